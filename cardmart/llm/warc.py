"""Write web pages to WARC archives and read them back, recovering from corrupt records."""

import logging
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.llm.batches import SLICE_SIZE, make_batch_builder, slice_batches
from cardmart.llm.warc_format import Span, serialize_record, scan
from cardmart.operators.joins import salted_join
from cardmart.sources.folders import Folder
from cardmart.sources.scratch import stage

log = logging.getLogger(__name__)

RESPONSE, REVISIT = "response", "revisit"
PAGE_ID_FIELD = "WARC-Page-ID"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
SPAN_SCHEMA = (
    "file string, offset long, length long, damage string, record_type string, "
    "fields map<string,string>, payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    compress: bool = True,
) -> DataFrame:
    """Write one WARC record per page (``page_id``, ``url``, ``html``) to a new or empty folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id gets a
    response record and the others get revisit records. Each task writes one archive to a temporary
    file and renames it once complete, so task retries are idempotent. Returns a manifest with each
    ``file`` and its ``n_records``.

    Null html becomes an empty payload, and a null or empty URL becomes ``about:blank``. Whitespace
    and control characters in URLs are percent-encoded. Null ids sort last. Duplicate rows each get
    a record, with the same record id. Empty input produces no files. Extra columns are ignored.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    target.create()
    uri = _arrow_uri(target)
    suffix = ".warc.gz" if compress else ".warc"
    capture_time = (captured_at or datetime.now()).astimezone(timezone.utc)
    warc_date = capture_time.strftime("%Y-%m-%dT%H:%M:%SZ")
    manifest_schema = "file string, n_records long"
    build_batch = make_batch_builder(manifest_schema)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in slice_batches(batches) for row in batch.to_pylist())
        if (page := next(rows, None)) is None:
            return
        fs, root = FileSystem.from_uri(uri)
        temp_path, n_records = f"{root}/.{uuid4().hex}", 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=SLICE_SIZE
        ) as stream:
            while page is not None:
                stream.write(_page_record(page, warc_date, compress))
                page, n_records = next(rows, None), n_records + 1
        name = f"pages-{TaskContext.get().partitionId():06}{suffix}"
        fs.move(temp_path, f"{root}/{name}")
        yield build_batch([name], [n_records])

    return stage(
        _with_record_ids(pages, min_revisit_bytes).mapInArrow(write, manifest_schema)
    )


def read_archives(
    spark: SparkSession, folder: str, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Read a folder's ``*.warc`` and ``*.warc.gz`` files, one row per record or corrupt range.

    Each row covers ``length`` bytes of ``file`` starting at ``offset``. A record has a
    ``record_type``, ``fields`` keyed by lowercase name and a ``payload``. A corrupt range has only
    ``damage``, which names the failed check: gzip, version line, header, length, digest, or size
    above ``max_record_bytes``. Corrupt ranges are also logged, and reading resumes at the next
    valid record. All rows from one gzip member share that member's offset and length.

    Each task streams one file at a time. An empty file or folder produces no rows.
    """
    source = Folder(spark, folder)
    uri = _arrow_uri(source)
    build_batch = make_batch_builder(SPAN_SCHEMA)
    if not source.exists():
        raise FileNotFoundError(folder)
    file_names = [
        name for name in source.names() if name.endswith((".warc", ".warc.gz"))
    ]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            with fs.open_input_file(f"{root}/{name}") as file:
                for spans in _batch_spans(scan(file, max_record_bytes)):
                    yield build_batch(*zip(*(_span_row(name, span) for span in spans)))

    files_df = spark.createDataFrame(
        pa.table({"file": pa.array(file_names, pa.string())})
    )
    return files_df.repartition(max(len(file_names), 1)).mapInArrow(read, SPAN_SCHEMA)


def page_inventory(spans: DataFrame) -> DataFrame:
    """Return the page id, payload size and payload digest of each response and revisit record.

    A revisit takes its size and digest from the response it references, whose page id is returned
    as ``refers_to``. These columns are null if that response is missing.
    """
    fields = F.col("fields")
    records = spans.filter(F.col("record_type").isin(RESPONSE, REVISIT)).select(
        fields[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        F.coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
            "response_id"
        ),
    )
    records = stage(records)
    responses = records.filter(F.col("record_type") == RESPONSE)
    originals = (
        responses.drop("record_type")
        .distinct()
        .withColumnRenamed("page_id", "refers_to")
    )
    revisits = records.filter(F.col("record_type") == REVISIT)
    revisits = revisits.drop("payload_bytes", "payload_digest")
    resolved = salted_join(revisits, originals, ["response_id"], ["page_id"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response_id")


def _arrow_uri(folder: Folder) -> str:
    return folder.uri.replace("s3a://", "s3://", 1)


def _with_record_ids(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_pages = pages.select(
        payload.alias("payload"), F.sha2(payload, 256).alias("digest"), "page_id", "url"
    )
    min_id = F.min(
        F.when(F.octet_length("payload") >= min_revisit_bytes, F.col("page_id"))
    )
    dupes = hashed_pages.groupBy("digest").agg(
        min_id.alias("original"), F.count("*").alias("n")
    )
    dupes = stage(dupes.filter("n > 1"))

    def build_record_id(id_col: str) -> Column:
        id_hash = F.md5(F.concat_ws(" ", id_col, "digest"))
        uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
        return F.regexp_replace(id_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")

    is_revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(
        F.col("page_id")
    )
    return salted_join(
        hashed_pages, dupes, ["digest"], ["page_id"], "left", counts=dupes
    ).select(
        *hashed_pages.columns,
        build_record_id("page_id").alias("record_id"),
        F.when(is_revisit, build_record_id("original")).alias("refers_to"),
    )


def _page_record(page: dict, warc_date: str, compress: bool) -> bytes:
    url = UNSAFE_IN_URI.sub(lambda match: quote(match[0]), page["url"] or "about:blank")
    fields = {
        "WARC-Type": RESPONSE,
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields[PAGE_ID_FIELD] = page["page_id"]
    http_header = HTTP_HEAD % len(page["payload"])
    if page["refers_to"] is None:
        return serialize_record(fields, http_header + page["payload"], compress)
    fields |= {"WARC-Type": REVISIT, "WARC-Refers-To": page["refers_to"]}
    return serialize_record(
        fields | {"WARC-Profile": IDENTICAL_PAYLOAD_PROFILE}, http_header, compress
    )


def _batch_spans(spans: Iterator[Span]) -> Iterator[list[Span]]:
    batch, size = [], 0
    for span in spans:
        batch.append(span)
        # Measure the content, since span.length may cover a gzip member with many records.
        parts = (
            (span.record.block, *span.record.fields.values())
            if span.record
            else (span.damage,)
        )
        size += sum(map(len, parts))
        if size >= SLICE_SIZE:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _span_row(file_name: str, span: Span) -> tuple:
    location = (file_name, span.offset, span.length)
    if span.record is None:
        log.warning(
            "Quarantined bytes of %s at offset %d, length %d: %s",
            *location,
            span.damage,
        )
        return *location, span.damage, None, None, None
    return (
        *location,
        None,
        span.record.fields["warc-type"],
        span.record.fields,
        span.record.payload,
    )
