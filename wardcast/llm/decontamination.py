"""Detect benchmark contamination with a prefix-filtered set similarity join, using only DataFrame functions.

Each benchmark window is a set of word shingles, ordered by ascending corpus frequency. A passage that contains t
of a window's n shingles must contain one of the n - t + 1 rarest, so only that prefix is joined (Chaudhuri et al.,
2006). The shingle's offset in the window determines where the passage would start, which filters out documents that
are too short and positions too close to either end (Xiao et al., 2008). The remaining candidates are verified word
by word.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
)

from wardcast.llm.columns import (
    document_key,
    lower_ascii,
    merge_spans,
    pack_row,
    unpack_row,
    text_or_empty,
    split_words,
)
from wardcast.operators.joins import join_skew_aware, union_all
from wardcast.runtime import checkpoint, checkpoint_as_parquet

# Words consist of digits, ASCII letters and all non-ASCII characters.
SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
SHINGLE_SIZE = 3
# Number of shingle hashes to broadcast per corpus scan. Larger benchmarks require multiple scans.
SCAN_SHINGLES = 4_000_000


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    min_containment: float = 1.0,
) -> DataFrame:
    """Add ``n_words``, ``hits`` (merged word spans matching benchmark windows) and the sorted matching ``item_ids``.

    A window is ``window_words`` consecutive words of a ``benchmark`` text, or the whole text if it is shorter. ASCII
    case and word separators are ignored. A window matches a passage of the same length that has at least a
    ``min_containment`` fraction of its shingles at the same positions; a value of 1 requires identical words.

    Every row is returned once and evaluated on its own full text, even if its id is null or duplicated. Null and
    empty texts have no words, in both documents and benchmark items. Item ids are cast to strings (empty for null)
    and deduplicated. Input columns with the same names as the output columns are overwritten.
    """
    windows = _benchmark_windows(benchmark, window_words)
    occurrences = checkpoint(
        _find_occurrences(docs, windows, window_words, min_containment)
    )
    hits = occurrences.groupBy("document").agg(
        merge_spans("start", "end").alias("hits")
    )
    items = join_skew_aware(
        occurrences.select("document", "window").distinct(),
        windows,
        ["window"],
        spread_by="document",
    )
    items = items.groupBy("document").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )

    n_words = (
        size(split_words(text_or_empty(), SEPARATORS)).cast("long").alias("n_words")
    )
    keyed_docs = docs.select(document_key().alias("document"), n_words, pack_row())
    output_columns = {
        "n_words": col("n_words"),
        "hits": coalesce("hits", array()),
        "item_ids": coalesce("item_ids", array()),
    }
    return unpack_row(
        keyed_docs.join(hits.join(items, "document"), "document", "left"),
        output_columns,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    min_containment: float = 1.0,
) -> DataFrame:
    """Return the input rows, unchanged, for which ``find_contamination`` would report no hits."""
    occurrences = _find_occurrences(
        docs, _benchmark_windows(benchmark, window_words), window_words, min_containment
    )
    contaminated = checkpoint_as_parquet(
        occurrences.select("document").distinct(), "contaminated"
    )
    keyed_docs = docs.select(document_key().alias("document"), pack_row())
    return unpack_row(keyed_docs.join(contaminated, "document", "left_anti"), {})


def _tokenize() -> Column:
    return split_words(lower_ascii(text_or_empty()), SEPARATORS).alias("words")


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return distinct (``item_id``, ``window``) pairs, with each window as a space-separated string."""
    items = benchmark.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item_id"), _tokenize()
    )
    starts = items.selectExpr(
        "*",
        f"explode(sequence(1, greatest(size(words) - {window_words} + 1, 1))) AS at",
    )
    windows = starts.selectExpr(
        "item_id", f"concat_ws(' ', slice(words, at, {window_words})) AS window"
    )
    return checkpoint_as_parquet(windows.filter("window != ''").distinct(), "windows")


def _explode_shingles(rows: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per n-gram of size ``width``, with its position ``at`` and hash ``shingle``."""
    positions_expr = "explode(if(size(words) < width, array(), sequence(0, size(words) - width))) AS at"
    hash_args = ", ".join(
        f"if(width > {i}, words[at + {i}], NULL)" for i in range(SHINGLE_SIZE)
    )
    return rows.selectExpr("*", positions_expr).selectExpr(
        "*", f"xxhash64({hash_args}) AS shingle"
    )


def _find_occurrences(
    docs: DataFrame, windows: DataFrame, window_words: int, min_containment: float
) -> DataFrame:
    """Return the ``document``, ``window``, and ``start`` and ``end`` word offsets of each match."""
    if window_words < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "window_words must be positive and min_containment above 0 and at most 1"
        )
    distinct_windows = (
        windows.select("window")
        .distinct()
        .selectExpr("window", "split(window, ' ') AS words")
        .selectExpr(
            "*", "size(words) AS length", f"least(size(words), {SHINGLE_SIZE}) AS width"
        )
        .selectExpr(
            "*",
            f"greatest(ceil({min_containment} * (length - width + 1) - 1e-9), 1) AS needed",
        )
    )
    shingles = checkpoint(
        _explode_shingles(distinct_windows)
        .drop("words")
        .withColumnRenamed("at", "offset")
    )
    widths = [row.width for row in shingles.select("width").distinct().collect()] or [
        SHINGLE_SIZE
    ]
    corpus = docs.select(document_key().alias("document"), _tokenize())
    corpus = _explode_shingles(corpus.withColumn("width", explode(lit(widths))))

    frequencies = _scan(
        corpus, shingles, lambda matches: matches.groupBy("shingle").count()
    )
    rank = row_number().over(
        Window.partitionBy("window").orderBy(
            asc_nulls_first("count"), "shingle", "offset"
        )
    )
    ranked = join_skew_aware(
        shingles, frequencies, ["shingle"], "left", spread_by="window"
    ).withColumn("rarity", rank)
    prefixes = ranked.filter(
        "rarity <= length - width + 2 - needed AND count > 0"
    ).drop("rarity", "count")
    prefixes = checkpoint_as_parquet(prefixes, "prefixes")

    def extract_context(matches: DataFrame) -> DataFrame:
        before = f"least(at, {window_words - 1})"
        context = f"concat_ws(' ', slice(words, at - {before} + 1, {before} + {window_words})) AS around"
        return matches.selectExpr(
            "document",
            "shingle",
            "at",
            "size(words) AS n_words",
            f"{before} AS before",
            context,
        )

    candidates = (
        join_skew_aware(
            _scan(corpus, prefixes, extract_context),
            prefixes,
            ["shingle"],
            spread_by="document, at",
        )
        .selectExpr("*", "at - offset AS start", "at - offset + length AS end")
        .filter("length <= n_words AND start >= 0 AND end <= n_words")
    )
    # Count matching shingles: positions where the run of matching words is at least the shingle width.
    overlap = """aggregate(
        zip_with(split(window, ' '), slice(split(around, ' '), before - offset + 1, length), (a, b) -> a = b),
        struct(0 AS run, 0 AS total),
        (seen, same) -> struct(
            if(same, seen.run + 1, 0) AS run, seen.total + if(same AND seen.run + 1 >= width, 1, 0) AS total
        )
    ).total"""
    return candidates.filter(f"if(offset <= before, {overlap}, 0) >= needed").select(
        "document", "window", "start", "end"
    )


def _scan(
    corpus: DataFrame,
    target_shingles: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to the corpus rows matching ``target_shingles``. Other rows are never shuffled."""
    hashes = checkpoint(target_shingles.select("shingle").distinct())
    n_scans = hashes.count() // SCAN_SHINGLES + 1
    buckets = [
        broadcast(hashes.filter(pmod("shingle", lit(n_scans)) == i))
        for i in range(n_scans)
    ]
    results = (
        transform(corpus.join(bucket, "shingle", "left_semi")) for bucket in buckets
    )
    return union_all(checkpoint_as_parquet(result, "shingles") for result in results)
