"""Small synthetic corpora and single-node reference implementations of the corpus operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row document key home shared variant keeper fingerprint first words width at shingle window site lane offset "
    "number signals label family section tokens start digest block original segment score count a.b"
).split()
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = DOCUMENT_SCHEMA,
    partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame from ``rows`` with the given number of partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema)
    ).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of ``CONFLICTING_COLUMNS`` as a literal column whose value is its own name."""
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    """Assert that the columns added by ``with_conflicting_columns`` are present and unchanged."""
    rows = df.toArrow().select(CONFLICTING_COLUMNS).to_pylist()
    assert rows and all(
        row == {name: name for name in CONFLICTING_COLUMNS} for row in rows
    )


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate ``n_words`` words from random syllables."""
    syllables = "ka lo mi ne su ra té vo ßu di Pa we yo".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_documents(seed: int = 0) -> list[tuple]:
    """Generate documents with nulls, blanks, duplicate ids and rows, exact and near duplicates, overlaps and long texts."""
    rng = random.Random(seed)
    passage = random_text(rng, 60)
    article = random_text(rng, 400)
    long_text = random_text(rng, 40_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, "one"),
        (5, "ONE"),
        (6, "two words"),
        (None, article),
        (None, None),
    ]
    rows += [
        (7, article),
        (7, article),
        (7, passage),
        (8, article),
        (9, f"{article} end"),
        (-5, random_text(rng, 30)),
    ]
    rows += [
        (10, long_text),
        (11, f"{long_text[1000:90_000]} {passage}"),
        (12, "a" * 3000),
        (13, "b" + "a" * 200 + " "),
    ]
    rows += [
        (14, "é" + "x" * 49 + "é"),
        (15, "©" + "x" * 49 + "è"),
        (2**62, f"{passage}\x00😀"),
    ]
    return rows + [
        (20 + i, f"{random_text(rng, 20)} {passage[i:]} {random_text(rng, 20)}")
        for i in range(20)
    ]


def mask_to_spans(mask: Iterable[bool]) -> list[tuple[int, int]]:
    """Return the half-open ``(start, end)`` span of each run of true values."""
    spans, offset = [], 0
    for value, run in groupby(mask):
        start, offset = offset, offset + len(list(run))
        spans += [(start, offset)] * bool(value)
    return spans


def repeated_spans(
    rows: Sequence[tuple], width: int = 50
) -> list[list[tuple[int, int]]]:
    """Return each row's byte spans covered by ``width``-byte substrings that also occur in a document with a smaller id."""
    texts = [b"" if doc_id is None else (text or "").encode() for doc_id, text in rows]
    min_doc_ids: dict[bytes, int] = {}
    for (doc_id, _), data in zip(rows, texts):
        for pos in range(len(data) - width + 1):
            min_doc_ids[data[pos : pos + width]] = min(
                min_doc_ids.get(data[pos : pos + width], doc_id), doc_id
            )
    spans = []
    for (doc_id, _), data in zip(rows, texts):
        duplicate_mask = np.zeros(len(data), bool)
        for pos in range(len(data) - width + 1):
            if min_doc_ids[data[pos : pos + width]] < doc_id:
                duplicate_mask[pos : pos + width] = True
        spans.append(mask_to_spans(duplicate_mask))
    return spans


def reference_simhash(text: str | None, shingle_words: int = 4) -> int:
    """Compute the unsigned 64-bit SimHash fingerprint of a text."""
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - shingle_words + 1, bool(words)))
    shingles = [b" ".join(words[start : start + shingle_words]) for start in starts]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def hamming_groups(values: Sequence[int], max_distance: int) -> list[int]:
    """Cluster unsigned values by all-pairs Hamming distance, labelling each with the smallest index in its cluster."""
    fingerprints = np.array(values, np.uint64)
    cluster_ids = np.arange(len(values))
    for fingerprint in fingerprints:
        matched_ids = np.unique(
            cluster_ids[np.bitwise_count(fingerprints ^ fingerprint) <= max_distance]
        )
        cluster_ids[np.isin(cluster_ids, matched_ids)] = matched_ids[0]
    return cluster_ids.tolist()
