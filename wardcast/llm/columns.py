"""Column expressions shared by the document operators."""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    split,
    struct,
    translate,
    xxhash64,
)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def split_words(text: Column, separators: str) -> Column:
    """Split text on the given ASCII separators, dropping empty strings.

    The character class lists each separator: Java uses a lookup table for these, but checks ranges sequentially.
    """
    char_class = "".join(f"\\x{ord(separator):02X}" for separator in separators)
    return array_remove(split(text, f"[{char_class}]"), "")


def document_key() -> Column:
    """Build a key that distinguishes documents with duplicate or null ids by text hash. Keys sort by id, nulls last."""
    return struct(
        isnull("doc_id").alias("unnumbered"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's intermediate columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Unpack the struct from ``pack_row`` and append ``new_columns``, replacing columns of the same name."""
    passthrough_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    return df.select(
        *[col("row")[name].alias(name) for name in passthrough_columns],
        *[value.alias(name) for name, value in new_columns.items()],
    )


def merge_spans(start: str, end: str) -> Column:
    """Merge a group's overlapping or adjacent half-open spans into a sorted array of (``start``, ``end``) structs."""
    return expr(f"""transform(
            array(struct(sort_array(collect_list({start})) AS starts, sort_array(collect_list({end})) AS ends)),
            sorted -> zip_with(
                filter(sorted.starts, (at, i) -> i = 0 OR at > sorted.ends[i - 1]),
                filter(sorted.ends, (at, i) -> i = size(sorted.ends) - 1 OR at < sorted.starts[i + 1]),
                (opens, closes) -> named_struct('start', opens, 'end', closes)
            )
        )[0]""")
