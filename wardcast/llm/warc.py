"""Write pages as WARC records, and read archives of any size in parallel by byte range.

A record's magic bytes can also occur inside a payload, so a task cannot find the record boundaries in its range on
its own. Instead, it lists every candidate offset with the offset at which the next record would have to start. The
valid records are those reachable by following successors from the start of the file. Pointer jumping resolves that
chain in a logarithmic number of steps: first within each range, then across ranges.
"""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import takewhile
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    expr,
    format_string,
    lit,
    lpad,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha1,
    substring,
    translate,
    when,
)

from wardcast.functions.arrays import evaluate_once
from wardcast.operators.joins import join_skew_aware
from wardcast.runtime import checkpoint, checkpoint_as_parquet

# Constants from the WARC 1.1 (ISO 28500), HTTP, gzip and base32 (RFC 4648) specifications.
RECORD_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %s\r\n\r\n"
BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

# A header with more lines than this is treated as malformed.
MAX_HEADER_LINES = 1_000
# Read buffer size, and target size of each batch returned to Spark.
READ_BYTES, RETURNED_BYTES = 1 << 20, 1 << 22

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)


def payload_digest(payload: Column) -> Column:
    """Return the SHA-1 digest in uppercase base32. Every ten hex digits convert to eight base32 digits."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = [
            lpad(conv(substring(hex_digest, i + 1, 10), 16, 32), 8, "0")
            for i in range(0, 40, 10)
        ]
        return translate(concat(*groups), BASE32_DIGITS, BASE32_LETTERS)

    return evaluate_once(sha1(payload), hex_to_base32)


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id generated by ``write_warc``; null for any other id."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> None:
    """Write one uncompressed record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a response
    record, and the others become revisit records that reference it and omit the payload. Rows tied for the largest
    id are all responses, and null ids sort lowest. Null html is written as an empty payload and a null URL as
    ``about:blank``. Other columns are ignored, and empty input produces an empty archive. Spark's built-in writer
    names and commits the files, so losing an executor does not leave a partial archive.
    """
    html = coalesce("html", lit(""))
    url = regexp_replace(
        regexp_replace(coalesce("url", lit("about:blank")), "\r", "%0D"), "\n", "%0A"
    )
    rows = pages.select(
        "page_id",
        url.alias("url"),
        html.alias("html"),
        payload_digest(html).alias("digest"),
    )
    duplicates = (
        rows.filter(octet_length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1 AND original IS NOT NULL")
    )
    rows = join_skew_aware(
        rows,
        checkpoint_as_parquet(duplicates, "payloads"),
        ["digest"],
        "left",
        spread_by="page_id",
    )

    def format_header(name: str, value: Column | str) -> Column:
        return concat(lit(f"{name}: "), lit(value).cast("string"))

    def format_record_id(id_column: str) -> Column:
        return format_string("<urn:page:%s:%s>", id_column, "digest")

    is_revisit = expr("original IS NOT NULL AND page_id IS DISTINCT FROM original")
    http_head = format_string(HTTP_HEAD, octet_length("html"))
    lines = [
        lit("WARC/1.1"),
        format_header("WARC-Type", when(is_revisit, "revisit").otherwise("response")),
        format_header("WARC-Record-ID", format_record_id("page_id")),
        format_header(
            "WARC-Date",
            f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        ),
        format_header("WARC-Target-URI", col("url")),
        format_header("WARC-Payload-Digest", concat(lit("sha1:"), "digest")),
        format_header("WARC-Profile", when(is_revisit, REVISIT_PROFILE)),
        format_header("WARC-Refers-To", when(is_revisit, format_record_id("original"))),
        format_header("Content-Type", "application/http; msgtype=response"),
        format_header("Content-Length", octet_length("block")),
        lit(""),
        col("block"),
    ]
    rows = rows.withColumn(
        "block", concat_ws("", http_head, when(~is_revisit, col("html")))
    )
    rows.select(concat_ws("\r\n", *lines)).write.text(
        output_dir, compression="none", lineSep=BLANK_LINE.decode()
    )


def read_warc(
    spark: SparkSession, path: str, range_bytes: int = 32 << 20, strict: bool = True
) -> DataFrame:
    """Read archives into one row per record: ``file``, ``offset``, ``headers``, ``http_head`` and ``payload``.

    Archives may be uncompressed or gzipped per record, on any file system PyArrow supports. Header names are
    lowercased. ``http_head`` is null unless the block is an HTTP message. A corrupt or truncated record raises an
    error; with ``strict=False``, the records before it in that file are returned instead.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .filter("length > 0")
    )
    ranges = files.selectExpr(
        "path AS file",
        "length",
        f"explode(sequence(0, length - 1, {range_bytes})) AS start",
    )
    ranges = ranges.selectExpr(
        "file", "start", f"least(start + {range_bytes}, length) AS end"
    )
    n_ranges, last_start = ranges.agg(count("*"), F.max("start")).first()
    n_tasks = max(min(n_ranges, int(spark.conf.get("spark.sql.shuffle.partitions"))), 1)

    candidates = ranges.repartition(n_tasks).mapInArrow(
        _list_candidates, "file string, offset long, exit long"
    )
    file_starts = ranges.filter("start = 0").selectExpr("file", "start AS offset")
    entries = _find_reachable_offsets(
        file_starts,
        checkpoint_as_parquet(candidates, "boundaries"),
        (last_start or 0) // range_bytes,
    )
    verified = ranges.join(
        entries.withColumn("start", expr(f"offset - offset % {range_bytes}")),
        ["file", "start"],
    )
    return verified.repartition(n_tasks).mapInArrow(
        lambda batches: _read_records(batches, strict),
        "file string, offset long, headers map<string, string>, http_head string, payload binary",
    )


def _find_reachable_offsets(
    reached: DataFrame, candidates: DataFrame, max_hops: int
) -> DataFrame:
    """Find the offsets reachable within ``max_hops`` range exits. Each iteration doubles the jump distance."""
    entry_offsets = reached.union(candidates.select("file", "exit")).distinct()
    jumps = candidates.join(entry_offsets, ["file", "offset"], "left_semi")
    for _ in range(max_hops.bit_length()):
        jumps = checkpoint(jumps)
        reached = checkpoint(
            reached.union(
                jumps.join(reached, ["file", "offset"], "left_semi").select(
                    "file", "exit"
                )
            )
        )
        jumps = (
            jumps.toDF("file", "offset", "via")
            .join(jumps.toDF("file", "via", "exit"), ["file", "via"])
            .drop("via")
        )
    return reached


def _list_candidates(ranges: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each candidate whose successor chain leaves its range, with the first offset outside it as ``exit``."""
    for batch in ranges:
        for file, start, end in zip(*batch.to_pydict().values()):
            with _open(file) as stream:
                is_gzip = stream.read(len(GZIP_MAGIC)) == GZIP_MAGIC
                magic = GZIP_MAGIC if is_gzip else RECORD_MAGIC
                stream.seek(start)
                matches = re.finditer(
                    re.escape(magic), stream.read(end - start + len(magic) - 1)
                )
                candidates = [start + match.start() for match in matches]
                links = [
                    (pos, record.successor)
                    for pos in candidates
                    if (record := _read_record_at(stream, pos, is_gzip, False))
                ]
            offset, successor = np.array(links, np.int64).reshape(-1, 2).T
            tail = np.where(
                np.isin(successor, offset),
                np.searchsorted(offset, successor),
                np.arange(len(offset)),
            )
            for _ in range(len(tail).bit_length()):
                tail = tail[tail]
            has_exit = successor[tail] >= end
            yield pa.record_batch(
                {
                    "file": pa.repeat(file, has_exit.sum()),
                    "offset": offset[has_exit],
                    "exit": successor[tail][has_exit],
                }
            )


def _read_records(
    ranges: Iterator[pa.RecordBatch], strict: bool
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for byte_range in (row for batch in ranges for row in batch.to_pylist()):
        file = byte_range["file"]
        offset = byte_range["offset"]
        with _open(file) as stream:
            is_gzip = stream.read(len(GZIP_MAGIC)) == GZIP_MAGIC
            while offset < byte_range["end"] and (
                record := _read_record_at(stream, offset, is_gzip, True)
            ):
                rows.append({"file": file, "offset": offset, **record.content()})
                offset, n_bytes = record.successor, n_bytes + len(
                    record.block
                ) + 100 * len(record.headers)
                if n_bytes >= RETURNED_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, n_bytes = [], 0
        if strict and offset < byte_range["end"]:
            raise ValueError(f"no whole WARC record at byte {offset} of {file}")
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


class _Record(NamedTuple):
    headers: dict[str, str]
    block: bytes
    successor: int

    def content(self) -> dict:
        if not self.headers.get("content-type", "").startswith("application/http"):
            return {"headers": self.headers, "payload": self.block}
        head, _, payload = self.block.partition(BLANK_LINE)
        return {
            "headers": self.headers,
            "http_head": head.decode("latin-1"),
            "payload": payload,
        }


def _open(uri: str) -> BinaryIO:
    filesystem, path = FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@")
    )
    return io.BufferedReader(filesystem.open_input_file(path), READ_BYTES)


def _read_record_at(
    stream: BinaryIO, offset: int, is_gzip: bool, include_block: bool
) -> _Record | None:
    """Parse the record at ``offset``, or return None if no valid record starts there."""
    stream.seek(offset)
    source = io.BufferedReader(_GzipMember(stream)) if is_gzip else stream
    try:
        headers = _read_headers(source)
        if not re.fullmatch("[0-9]{1,15}", length := headers.get("content-length", "")):
            return None
        remaining = int(length) + len(BLANK_LINE)
        if include_block:
            chunks = (
                source.read(min(READ_BYTES, remaining - pos))
                for pos in range(0, remaining, READ_BYTES)
            )
            block = b"".join(takewhile(bool, chunks))
            is_valid = (
                len(block) == remaining
                and block.endswith(BLANK_LINE)
                and not (is_gzip and source.read(1))
            )
            return (
                _Record(headers, block[: -len(BLANK_LINE)], stream.tell())
                if is_valid
                else None
            )
        while is_gzip and source.read(READ_BYTES):
            pass
        return _Record(headers, b"", stream.tell() + (0 if is_gzip else remaining))
    except (zlib.error, EOFError):
        return None


def _read_headers(source: BinaryIO) -> dict[str, str]:
    """Parse a record's header fields, or return an empty dict if the header is malformed."""
    if source.read(len(VERSION_LINES[0])) not in VERSION_LINES:
        return {}
    headers, name = {}, None
    for _ in range(MAX_HEADER_LINES):
        line = source.readline().decode(errors="replace")
        if line == "\r\n":
            return headers
        if name and line.startswith((" ", "\t")):
            headers[name] += f" {line.strip()}"
            continue
        field, colon, value = line.partition(":")
        if not colon:
            break
        name = field.lower()
        headers[name] = (
            f"{headers[name]}, {value.strip()}" if name in headers else value.strip()
        )
    return {}


class _GzipMember(io.RawIOBase):
    """A decompressing reader for one gzip member. At EOF, the underlying stream is positioned just past it."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._stream.read(1 << 13)
            decompressed = self._inflater.decompress(compressed, len(buffer))
            if not compressed and not decompressed:
                raise EOFError
            self._stream.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)
