"""Tests for the five pipeline stages: end to end on sample data with injected cases, and individually on edge cases."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from tests.llm import corpus
from wardcast.llm import bpe, queries

DOCUMENT_WITH_METADATA_SCHEMA = (
    f"{corpus.DOCUMENT_SCHEMA}, lang string, source string, n_chars long"
)


def test_pipeline_handles_injected_cases_and_keeps_clean_documents(
    spark, small_dir, tmp_path
):
    texts = dict(corpus.read_sample_rows(small_dir, "documents", "doc_id", "text"))
    labels = corpus.read_sample_rows(small_dir, "labels", "doc_id", "quality", "toxic")
    clean_texts = [
        texts[doc_id]
        for doc_id, *flags in labels
        if flags == [1, 0] and 4000 < len(texts[doc_id]) < 9000
    ]
    # Reverse the word order to get equally clean texts that share no passage with existing documents.
    unique_texts = [
        " ".join(reversed(text.split()))
        for text in {text[:40]: text for text in clean_texts}.values()
    ]
    (item_text,), passage = (
        corpus.read_sample_rows(small_dir, "benchmark", "text")[0],
        unique_texts[0][1000:1600],
    )
    item_text = " ".join(reversed(item_text.split()))
    injected = {
        "original": unique_texts[0],
        "copy": unique_texts[0],
        "near copy": f"{unique_texts[0]} end",
        "quoting": f"{unique_texts[1]}\n{passage}\n{unique_texts[2]}",
        "leaking": f"{unique_texts[3]} {item_text}",
        "junk": unique_texts[4].replace(" ", "### "),
        "toxic": unique_texts[5].replace(". ", ". idiot moron "),
    }
    rows = [
        (10_000 + i, text, "en", name, len(text))
        for i, (name, text) in enumerate(injected.items())
    ]
    tables = {
        name: queries.read_table(spark, small_dir, name)
        for name in ("documents", "labels", "benchmark")
    }
    tables["documents"] = tables["documents"].union(
        corpus.table(spark, rows, DOCUMENT_WITH_METADATA_SCHEMA)
    )
    tables["benchmark"] = tables["benchmark"].union(
        corpus.table(spark, [(999, item_text)])
    )
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")

    result = corpus_pipeline.run(spark, str(tmp_path)).toArrow().to_pydict()
    retained_texts = {
        source: text
        for source, text in zip(result["source"], result["text"])
        if source in injected
    }
    assert retained_texts == {
        "original": unique_texts[0],
        "quoting": f"{unique_texts[1]}\n\n{unique_texts[2]}",
    }
    assert result["n_chars"] == list(map(len, result["text"]))
    decoded = bpe.decode_ids(
        queries.standard_vocabulary(), pa.array(result["token_ids"])
    )
    assert decoded.cast(pa.string()).to_pylist() == result["text"]
    clean_ids = {doc_id for doc_id, *flags in labels if flags == [1, 0]}
    assert len(clean_ids & set(result["doc_id"])) > 0.75 * len(clean_ids)


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stage_preserves_columns_on_edge_cases_and_handles_empty_input(
    spark, tiny_dir, name, stage
):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in corpus.make_edge_case_documents()
    ]
    docs = corpus.with_conflicting_columns(
        corpus.table(spark, rows, DOCUMENT_WITH_METADATA_SCHEMA)
    )
    result = stage(spark, docs, tiny_dir)
    assert result.dtypes[: len(docs.columns)] == docs.dtypes
    assert name == "byte_level_bpe" or result.columns == docs.columns
    corpus.assert_conflicting_columns_preserved(result)
    assert stage(spark, docs.filter(col("doc_id") == -999), tiny_dir).count() == 0
