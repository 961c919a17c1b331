"""Corpus operators with default settings, exposed as queries over a Spark session and a data directory.

Each query returns sizes and digests instead of texts and files, so that two runs can be compared cheaply.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_extract,
    sha2,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from wardcast.llm import (
    batches,
    bpe,
    chat,
    decontamination,
    repeats,
    sharding,
    simhash,
    urls,
    warc,
)
from wardcast.llm.columns import text_or_empty
from wardcast.llm.neighbours import PermutationIndex
from wardcast.llm.quality import QualityModel, fit_quality
from wardcast.llm.vocabulary import Vocabulary
from wardcast.operators.joins import join_skew_aware, union_all
from wardcast.runtime import scratch_folder

URL_RULES = (
    urls.Rule(urls.ALLOW, "com", "/"),
    urls.Rule(urls.BLOCK, "example.com", "/en/"),
    urls.Rule(urls.ALLOW, "www.example.com", "/en/"),
    urls.Rule(urls.BLOCK, "net", "/es/"),
    urls.Rule(urls.BLOCK, "net", "/fr/"),
)
N_SHARDS = 16
QUERY_ID_STRIDE = 50
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


@cache
def standard_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the 50,000-token byte-level vocabulary from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary.from_file(
        f"{folder or os.environ['TOKENIZER_DIR']}/{VOCABULARY_FILE}"
    )


def fit_default_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a quality model with two targets: ``junk`` (labelled with quality 0) and ``toxic``."""
    return fit_quality(
        docs, labels.selectExpr("doc_id", "quality = 0 AS junk", "toxic = 1 AS toxic")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL filter's decision for each page.

    A page is labelled bad if its URL path ends with the id of a junk or toxic document.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    is_bad = expr("bool_or(quality = 0 OR toxic = 1) AS bad")
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(is_bad)
    url_doc_id = regexp_extract(
        urls.url_path(col("url")), r"/(\d+)(?:/|\.html)?$", 1
    ).try_cast("long")
    labelled_pages = join_skew_aware(
        pages.withColumn("doc_id", url_doc_id), labels, ["doc_id"], spread_by="page_id"
    )
    return urls.filter_urls(pages, labelled_pages, URL_RULES).drop("url")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 size-balanced shards. ``slot`` is its position within the shard."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "text",
        sharding.record_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
    )
    slot_map = sharding.balance_shards(
        docs, scratch_folder(spark, "slot-maps"), N_SHARDS
    )
    return sharding.assign_shards(docs, slot_map).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "cast(NULL AS int) AS grown_shard",
        "virtual_slot",
        f"{slot_map.version} AS map_version",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate byte and span counts, and a digest of its deduplicated text.

    A duplicate is a passage of at least 50 bytes that also occurs in an earlier document.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeats.find_repeats(docs).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        expr(
            "aggregate(repeats, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
        ),
        size("repeats").cast("long").alias("n_spans"),
        sha2(repeats.deduplicated_text(whole_characters=False), 256).alias(
            "kept_sha256"
        ),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 4)."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of their decoded bytes."""
    vocabulary = standard_vocabulary()

    # A single UDF consumes the ids, so Spark runs it in the encoder's worker and never serializes them to the JVM.
    def summarise_tokens(token_ids: pa.Array) -> pa.Array:
        ids, offsets = batches.flatten_lists(token_ids)
        packed = batches.to_binary_array(
            ids.astype("<i4", copy=False).view(np.uint8), 4 * offsets
        )
        fields = {
            "n": np.diff(offsets),
            "packed": packed,
            "decoded": bpe.decode_ids(vocabulary, token_ids),
        }
        return pa.record_batch(fields).to_struct_array()

    summary = arrow_udf(
        summarise_tokens, "struct<n: long, packed: binary, decoded: binary>"
    )("token_ids")
    encoded = bpe.encode_documents(read_table(spark, data_dir, "documents"), vocabulary)
    return encoded.select("doc_id", summary.alias("tokens")).select(
        "doc_id",
        col("tokens.n").alias("n_tokens"),
        sha2("tokens.packed", 256).alias("ids_sha256"),
        sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations into windows, and return digests of the turns and loss text parsed back from them."""
    return union_all(map(_digest_formatted_windows, chat.format_windows_by_size(turns)))


def _digest_formatted_windows(formatted: DataFrame) -> DataFrame:
    windows = formatted.select(
        "conv_id",
        struct(
            "first_turn",
            chat.parse_new_turns().alias("turns"),
            chat.loss_text().alias("loss"),
        ).alias("window"),
        length("formatted").alias("chars"),
    )
    grouped = windows.groupBy("conv_id").agg(
        sort_array(collect_list("window")).alias("windows"),
        F.sum("chars").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return grouped.selectExpr(
        "*", "flatten(windows.turns) AS turns", "concat_ws('', windows.loss) AS loss"
    ).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(concat_ws("", lines), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words of each document that are covered by benchmark 10-grams, and summarise the matching items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "aggregate(hits, 0L, (total, span) -> total + span.end - span.start) AS n_hit",
        "cast(size(item_ids) AS long) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hits) > 0 AS contaminated",
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE kind = 'item' AND len(words) > 0
), passages AS (
    SELECT kind, id, width, unnest([
        {'first': i, 'passage': array_to_string(words[i:i + width - 1], ' ')} FOR i IN range(1, len(words) - width + 2)
    ], recursive := true)
    FROM texts, widths WHERE kind = 'document' OR width = least(len(words), 10)
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.first, d.first + d.width)) AS word
    FROM passages d JOIN passages i USING (passage) WHERE d.kind = 'document' AND i.kind = 'item'
)
SELECT id AS doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM texts WHERE kind = 'document') LEFT JOIN hits USING (id)
GROUP BY id, n_words
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read the archive back, and return the metadata of each record."""
    folder = scratch_folder(spark, "archive")
    warc.write_warc(read_table(spark, data_dir, "pages"), folder)
    headers = col("headers")
    is_response = headers["warc-type"] == "response"
    content_length = regexp_extract("http_head", r"Content-Length: (\d+)", 1).cast(
        "long"
    )
    header_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    return warc.read_warc(spark, folder).select(
        warc.parse_page_id(headers["warc-record-id"]).alias("page_id"),
        when(is_response, length("payload"))
        .otherwise(content_length)
        .alias("payload_bytes"),
        when(is_response, warc.payload_digest(col("payload")))
        .otherwise(header_digest)
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        warc.parse_page_id(headers["warc-refers-to"]).alias("refers_to"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, by cosine similarity, of each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(vectors).search(
        vectors.filter(col("vec_id") % QUERY_ID_STRIDE == 0)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being neither junk nor toxic, and whether to keep it."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_default_quality_model(docs, read_table(spark, data_dir, "labels"))
    return model.score(docs).select("doc_id", "score", "keep", "p_junk", "p_toxic")
