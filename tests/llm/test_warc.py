"""Tests for WARC round trips and payloads that resemble records. All pages and corrupt files are synthetic."""

import gzip
from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark.errors import PythonException

from tests.llm import corpus
from tests.support import assert_same_rows, session_settings, tuples
from wardcast.llm import queries, warc

PAGE_SCHEMA = "page_id long, url string, html string"


def make_warc_record(block: bytes) -> bytes:
    header = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nNote: one\r\n two\r\nContent-Length: %d"
        % len(block)
    )
    return b"%s\r\n\r\n%s\r\n\r\n" % (header, block)


def expected_records(pages):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = max(
            {
                other_id
                for other_id, _, other_html in pages
                if (other_html or "") == (html or "")
            }
            - {None},
            default=None,
        )
        type_and_ref = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        yield page_id, len(payload), b32encode(
            sha1(payload).digest()
        ).decode(), *type_and_ref


def test_edge_case_pages_round_trip(spark, tmp_path):
    embedded_warc = f"<pre>\r\n\r\n{(make_warc_record(b'inner') * 3).decode()}"
    pages = [
        (1, None, None),
        (2, "http://a/\r\n\r\nWARC/1.1", ""),
        (3, "u" * 100_000, embedded_warc),
        (-4, "", embedded_warc),
    ]
    pages += [(5, "x", "é😀" * 200_000), (6, "x", "twice"), (6, "x", "twice")]
    pages += [(None, "x", "twice"), (None, "x", "alone")]
    pages += [(100 + i, "x", "copied") for i in range(1500)]
    corpus.with_conflicting_columns(
        corpus.table(spark, pages, PAGE_SCHEMA)
    ).write.parquet(f"{tmp_path}/pages.parquet")
    with session_settings(spark, corpus.NO_BROADCAST):
        assert_same_rows(
            tuples(queries.archived_pages(spark, str(tmp_path))),
            expected_records(pages),
        )


def test_sample_pages_round_trip(spark, small_dir):
    pages = corpus.read_sample_rows(small_dir, "pages", "page_id", "url", "html")
    assert_same_rows(
        tuples(queries.archived_pages(spark, small_dir)), expected_records(pages)
    )


def test_small_payloads_are_not_written_as_revisit_records(spark, tmp_path):
    pages_df = corpus.table(
        spark,
        [(1, "a", "ab"), (2, "b", "ab"), (3, "c", "abc"), (4, "d", "abc")],
        PAGE_SCHEMA,
    )
    warc.write_warc(pages_df, f"{tmp_path}/a b", min_revisit_bytes=3)
    records_df = warc.read_warc(spark, f"{tmp_path}/a b").selectExpr(
        "headers['warc-target-uri']", "payload"
    )
    assert dict(tuples(records_df)) == {"a": b"ab", "b": b"ab", "c": b"", "d": b"abc"}


@pytest.mark.parametrize("range_bytes", [61, 1000, 10**6])
def test_embedded_archives_are_not_parsed_as_records(spark, tmp_path, range_bytes):
    # The fourth block ends with an embedded record whose end aligns with the start of the next real record.
    nested = make_warc_record(b"x" * 40) * 5
    nested_gzip = gzip.compress(make_warc_record(b"y"), 0) * 4
    bad_length_header = b"WARC/1.1\r\nContent-Length: 99999\r\n\r\n"
    blocks = [
        b"",
        nested,
        nested_gzip,
        b"\r\n\r\n" + make_warc_record(b"joins")[:-4],
        bad_length_header,
        b"end",
    ] * 2
    expected = []
    for name, pack in {
        "plain.warc": bytes,
        "packed.warc.gz": lambda record: gzip.compress(record, 0),
    }.items():
        records = [pack(make_warc_record(block)) for block in blocks]
        (tmp_path / name).write_bytes(b"".join(records))
        expected += [
            (name, sum(map(len, records[:i])), "one two", block)
            for i, block in enumerate(blocks)
        ]
    records_df = warc.read_warc(spark, str(tmp_path), range_bytes)
    records_df = records_df.selectExpr(
        "substring_index(file, '/', -1)", "offset", "headers.note", "payload"
    )
    assert_same_rows(tuples(records_df), expected)


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_truncated_file_raises_if_strict_and_otherwise_returns_complete_records(
    spark, tmp_path, pack
):
    (tmp_path / "cut.warc").write_bytes(
        pack(make_warc_record(b"whole")) + pack(make_warc_record(b"cut short"))[:-6]
    )
    assert tuples(
        warc.read_warc(spark, str(tmp_path), strict=False).select("payload")
    ) == [(b"whole",)]
    with pytest.raises(PythonException, match="no whole WARC record"):
        warc.read_warc(spark, str(tmp_path)).collect()


def test_oversized_content_length_stops_parsing_without_exhausting_memory(
    spark, tmp_path
):
    (tmp_path / "bad.warc").write_bytes(
        make_warc_record(b"whole")
        + b"WARC/1.1\r\nContent-Length: 999999999999999\r\n\r\n"
    )
    assert tuples(
        warc.read_warc(spark, str(tmp_path), strict=False).select("payload")
    ) == [(b"whole",)]


def test_empty_input_returns_no_records(spark, tmp_path):
    warc.write_warc(corpus.table(spark, [], PAGE_SCHEMA), f"{tmp_path}/empty")
    assert warc.read_warc(spark, f"{tmp_path}/empty").collect() == []
