"""Read and write WARC archives on any file system that Spark supports.

Large records are split into segments, which may span files. The reader groups segments by the first segment's
record id, sorts them by segment number, validates that none is missing and that the total length matches the
declared length, and then strips the HTTP framing. Unsegmented records are decoded without a shuffle.
"""

from __future__ import annotations

import gzip
import re
import string
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    isnotnull,
    isnull,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    sha1,
    struct,
    substring,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tieout.functions.headers import named
from tieout.llm import warc_format
from tieout.llm.columns import unique_column_name, let
from tieout.llm.tasks import SLICE_BYTES, map_arrow_batches
from tieout.llm.warc_format import WarcFormatError
from tieout.operators.joins import join_null_safe, broadcast_if_small
from tieout.storage import files
from tieout.storage.scratch import materialise

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maps output columns to the WARC header fields they are read from. Page-ID is this library's extension.
HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "page-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "declared_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
}
RECORD_SCHEMA = (
    ", ".join(f"{name} string" for name in ["file", *HEADER_COLUMNS, "problem"])
    + ", payload binary"
)
_SEGMENT_SCHEMA = f"{RECORD_SCHEMA}, origin string, segment long, total_length long"

ROWS_PER_BATCH = 5_000


@dataclass(frozen=True)
class WarcLayout:
    """Options for how pages are laid out in an archive."""

    # Duplicate payloads below this size are stored in full rather than as revisit records.
    min_revisit_bytes: int = 0
    segment_bytes: int = 16 << 10
    # Limits file size, since a read task loads a whole file into memory. A record's segments may span files.
    segments_per_file: int = 16_000
    chunk_bytes: int = 4 << 10
    compression_level: int = 3
    content_type: str = "text/html; charset=utf-8"
    date: datetime = field(default_factory=lambda: datetime.now(UTC))

    def __post_init__(self):
        if not 0 < self.segment_bytes <= 8 << 20:
            raise ValueError("A segment holds between 1 byte and 8 MiB")


def payload_digest(payload: Column | str) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, the encoding used in WARC headers."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = [
            lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in range(1, 41, 10)
        ]
        conv_alphabet = (string.digits + string.ascii_uppercase)[:32]
        return translate(
            concat(*groups), conv_alphabet, string.ascii_uppercase + "234567"
        )

    return let(sha1(payload), hex_to_base32)


def write_warc(pages: DataFrame, path: str, layout: WarcLayout | None = None) -> None:
    """Write one individually gzipped record per page to ``.warc.gz`` files in the new directory ``path``.

    The payload is ``html`` encoded as UTF-8, with null treated as empty. Payloads are deduplicated: the page with
    the smallest ``page_id`` becomes the ``response`` and the rest become ``revisit`` records. Null ids sort last, and
    rows tied for the smallest id are all responses. A null URL is written as ``about:blank``; whitespace and control
    characters in URLs are percent-encoded. Other columns are ignored, and empty input produces an empty archive.
    """
    layout, spark = layout or WarcLayout(), pages.sparkSession
    payload = coalesce(col("html").cast("binary"), lit(b""))
    payloads_df = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        payload_digest(payload).alias("digest"),
    )
    duplicates_df = (
        payloads_df.where(octet_length("payload") >= layout.min_revisit_bytes)
        .groupBy("digest", "page_id")
        .count()
        .groupBy("digest")
        .agg(
            F.min(struct(isnull("page_id"), "page_id", "count")).alias("first"),
            F.sum("count").alias("pages"),
        )
        .where(col("pages") > 1)
        .select(
            "digest",
            col("first.page_id").alias("first_id"),
            col("first.count").alias("responses"),
        )
    )
    is_revisit = col("responses").isNotNull() & ~col("page_id").eqNullSafe(
        col("first_id")
    )
    has_one_response = coalesce(
        col("responses") == 1, octet_length("payload") >= layout.min_revisit_bytes
    )
    captures = join_null_safe(
        payloads_df,
        broadcast_if_small(materialise(duplicates_df, "repeated-payloads")),
        ["digest"],
    ).select(
        monotonically_increasing_id().alias("number"),
        col("page_id").cast("string"),
        "url",
        "digest",
        has_one_response.alias("has_one_response"),
        when(~is_revisit, col("payload")).alias("payload"),
    )

    archive_id = uuid.uuid4()
    gzip_members = _map_rows(
        captures,
        lambda rows: _iter_gzip_members(rows, archive_id, layout),
        "payload binary",
    )
    # Spark has no raw binary writer, but its text writer passes bytes through and appends a line separator. A gzip
    # member under 16 MiB ends in a zero byte, so that byte is stripped and then restored by using NUL as the separator.
    writer = gzip_members.select(col("payload").cast("string")).write.option(
        "maxRecordsPerFile", layout.segments_per_file
    )
    writer.text(path, compression="none", lineSep="\0")
    part_files = files.list_text_part_files(spark, path).values()
    files.move_all(
        spark,
        {
            part_file: f"{part_file.removesuffix('.txt')}.warc.gz"
            for part_file in part_files
        },
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in ``path`` as one ``RECORD_SCHEMA`` row per logical record.

    ``payload`` is the body for an HTTP message, the record's block otherwise, and null for a revisit. It is also
    null for corrupt records, where ``problem`` is ``missing_segment``, ``wrong_length``, ``bad_http_head`` or
    ``bad_chunks``. A truncated file yields the records read so far plus one ``unreadable_archive`` row.
    Segments are deduplicated. Each task loads one file at a time, as stored on disk, of up to 2 GB.
    """
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    archives = archives.select("path", "content")

    def read_unsegmented(rows: Iterable[dict]) -> Iterator[dict]:
        return (
            _decode_payload(record)
            for record in _iter_raw_records(rows)
            if record.get("segment") is None
        )

    def read_segments(rows: Iterable[dict]) -> Iterator[dict]:
        return (
            record
            for record in _iter_raw_records(rows)
            if record.get("segment") is not None
        )

    def reassemble_records(rows: Iterable[dict]) -> Iterator[dict]:
        return (
            _decode_payload(_merge_segments(segments))
            for _, segments in groupby(rows, itemgetter("origin"))
        )

    segments_df = _map_rows(archives, read_segments, _SEGMENT_SCHEMA).repartition(
        "origin"
    )
    segments_df = segments_df.sortWithinPartitions("origin", "segment", "file")
    return _map_rows(archives, read_unsegmented, RECORD_SCHEMA).union(
        _map_rows(segments_df, reassemble_records, RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct that holds, for each revisit, the given ``columns`` of its original response.

    The original is a valid response with the same declared digest; ties go to the smallest ``columns`` values.
    The struct is null for other records and unmatched revisits. Materialize ``records`` first, as it is read twice.
    """
    records = records.drop("original")
    join_key = unique_column_name(records, "revisited")
    record_type = col("record_type")
    originals = (
        records.where(
            (record_type == "response")
            & isnull("problem")
            & isnotnull("declared_digest")
        )
        .groupBy(col("declared_digest").alias(join_key))
        .agg(F.min(struct(*map(named, columns))).alias("original"))
    )
    resolved_df = join_null_safe(
        records.withColumn(join_key, col("declared_digest")), originals, [join_key]
    ).drop(join_key)
    return resolved_df.withColumn(
        "original", when(record_type == "revisit", col("original"))
    )


def _iter_gzip_members(
    captures: Iterable[dict], archive_id: uuid.UUID, layout: WarcLayout
) -> Iterator[dict]:
    for capture in captures:
        for fields, block in _records(capture, archive_id, layout):
            member = gzip.compress(
                warc_format.serialize_record(fields, block),
                layout.compression_level,
                mtime=0,
            )
            if member[-1]:
                raise ValueError(
                    f"The WARC header of page {capture['page_id']} is over 8 MiB long"
                )
            yield {"payload": member[:-1]}


def _records(
    capture: dict, archive_id: uuid.UUID, layout: WarcLayout
) -> Iterator[tuple[dict, bytes]]:
    """Yield the header fields and block of each record for one page.

    If a payload has a single response, its record id is derived from the digest so that revisits can reference it.
    """

    def make_record_id(name: object) -> str:
        return f"<{uuid.uuid5(archive_id, str(name)).urn}>"

    def build_fields(record_type: str, record_id: str) -> dict:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": f"{layout.date.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
            "WARC-Target-URI": _escape_header_value(capture["url"] or "about:blank"),
        }

    http_header = warc_format.build_http_header(layout.content_type)
    capture_id = make_record_id(capture["number"])
    response_id = (
        make_record_id(capture["digest"]) if capture["has_one_response"] else None
    )
    page_fields = {
        "WARC-Payload-Digest": f"sha1:{capture['digest']}",
        "Page-ID": capture["page_id"] and _escape_header_value(capture["page_id"]),
        "Content-Type": "application/http;msgtype=response",
    }
    if capture["payload"] is None:
        yield build_fields("revisit", capture_id) | {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": response_id,
        } | page_fields, http_header
        return

    origin_id = response_id or capture_id
    block = http_header + warc_format.encode_chunked(
        capture["payload"], layout.chunk_bytes
    )
    first_segment, *continuations = warc_format.split_bytes(block, layout.segment_bytes)
    yield build_fields("response", origin_id) | {
        "WARC-Segment-Number": 1 if continuations else None
    } | page_fields, first_segment
    for segment_number, segment in enumerate(continuations, 2):
        segment_fields = {
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number > len(continuations) else None
            ),
        }
        yield build_fields(
            "continuation", make_record_id(f"{origin_id}{segment_number}")
        ) | segment_fields, segment


def _escape_header_value(value: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), value)


def _iter_raw_records(archives: Iterable[dict]) -> Iterator[dict]:
    """Yield each file's records as stored, with the raw block as ``payload``."""

    def parse_int(text: str | None) -> int | None:
        return (
            None
            if text is None
            else int(text) if re.fullmatch("[0-9]{1,18}", text) else -1
        )

    for archive in archives:
        try:
            for fields, block in warc_format.parse_records(archive["content"]):
                yield {
                    column: fields.get(name) for column, name in HEADER_COLUMNS.items()
                } | {
                    "file": archive["path"],
                    "payload": block,
                    "origin": fields.get(
                        "warc-segment-origin-id", fields.get("warc-record-id")
                    ),
                    "segment": parse_int(fields.get("warc-segment-number")),
                    "total_length": parse_int(fields.get("warc-segment-total-length")),
                }
        except WarcFormatError as error:
            yield {"file": archive["path"], "problem": str(error)}


def _merge_segments(segments: Iterable[dict]) -> dict:
    """Reassemble one record from its segments, which must be sorted by segment number."""
    unique_segments = [
        next(duplicates) for _, duplicates in groupby(segments, itemgetter("segment"))
    ]
    block = b"".join(segment["payload"] for segment in unique_segments)
    declared_length = unique_segments[-1]["total_length"]
    if declared_length is None or any(
        segment["segment"] != number
        for number, segment in enumerate(unique_segments, 1)
    ):
        return unique_segments[0] | {"problem": "missing_segment"}
    return unique_segments[0] | (
        {"payload": block}
        if len(block) == declared_length
        else {"problem": "wrong_length"}
    )


def _decode_payload(record: dict) -> dict:
    if record.get("problem") or record["record_type"] == "revisit":
        return record | {"payload": None}
    if not (record["content_type"] or "").lower().startswith("application/http"):
        return record
    try:
        return record | {"payload": warc_format.extract_http_payload(record["payload"])}
    except WarcFormatError as error:
        return record | {"payload": None, "problem": str(error)}


def _map_rows(
    df: DataFrame, transform: Callable[[Iterable[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``transform``, limiting output batches by ``payload`` size and row count."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered_rows, buffered_bytes = [], 0
        for row in transform(row for batch in batches for row in batch.to_pylist()):
            buffered_rows.append(row)
            buffered_bytes += len(row["payload"] or b"")
            if buffered_bytes >= SLICE_BYTES or len(buffered_rows) == ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)
                buffered_rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)

    return map_arrow_batches(df, transform_batches, schema)
