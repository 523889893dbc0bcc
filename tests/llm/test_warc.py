import base64
import gzip
import hashlib
import random
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardmart.llm.warc import page_inventory, read_archives, write_archives
from cardmart.llm.warc_format import serialize_record, scan
from tests.comparing import sort_rows, rows
from tests.llm.corpus import generate_text

# The pages and records here are synthetic, and any corruption is intentional.
PAGES_SCHEMA = "page_id long, url string, html string"
HEADER_FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x>",
    "WARC-Date": "2024-01-01T00:00:00Z",
}
BLOCKS = [generate_text(n, 3000 * (n % 3)).encode() for n in range(6)]


def get_spans(data: bytes, limit: int = 1 << 20):
    spans = list(scan(pa.BufferReader(data), limit))
    byte_ranges = sorted({(span.offset, span.offset + span.length) for span in spans})
    assert [0, *(end for _, end in byte_ranges)] == [
        *(start for start, _ in byte_ranges),
        len(data),
    ]
    return spans


@settings(deadline=None, max_examples=300)
@given(
    st.booleans(), st.integers(0, 5), st.floats(0, 1), st.integers(0, 9000), st.binary()
)
def test_corruption_is_isolated_to_affected_record(
    compress, index, fraction, n_removed, inserted
):
    records = [serialize_record(HEADER_FIELDS, block, compress) for block in BLOCKS]
    offset = int(fraction * len(records[index]))
    records[index] = (
        records[index][:offset] + inserted + records[index][offset + n_removed :]
    )
    actual = [span.record.block for span in get_spans(b"".join(records)) if span.record]
    assert actual in (BLOCKS, BLOCKS[:index] + BLOCKS[index + 1 :])


@pytest.mark.parametrize(
    "old, new, damage",
    [
        (b"WARC/1.1", b"WARC/9.9", "no version line"),
        (b"WARC-Date:", b"WARC-Date", "bad header"),
        (b"Length: 7", b"Length: -7", "bad header"),
        (b"Length: 7", b"Length: 9", "wrong length"),
        (b"Length: 7", b"Length: 99999", "truncated"),
        (b"content", b"contest", "wrong digest"),
    ],
)
def test_corrupt_span_reports_failed_check(old, new, damage):
    record = serialize_record(HEADER_FIELDS, b"content", compress=False)
    spans = get_spans(record + record.replace(old, new) + gzip.compress(record))
    assert [span.damage for span in spans] == [None, damage, None]


def test_reads_format_variants_and_rejects_decompression_bombs():
    digest = base64.b32encode(hashlib.sha1(b"abc").digest())
    record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x>\r\nWARC-Date: 2024\r\n"
        b"Note: two\r\n\tlines\r\n"
        b"WARC-Block-Digest: sha1:%s\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    ) % digest
    gzip_bomb = serialize_record(HEADER_FIELDS, bytes(50_000), compress=True)
    spans = get_spans(gzip_bomb + gzip.compress(record * 2), limit=10_000)
    assert [span.damage for span in spans] == ["too large", None, None]
    assert (spans[2].record.fields["note"], spans[2].record.payload) == (
        "two lines",
        b"abc",
    )


def test_corrupt_record_does_not_affect_rest_of_gzip_member():
    records = [
        serialize_record(HEADER_FIELDS, block, compress=False) for block in BLOCKS
    ]
    records[2] = records[2].replace(b"ka", b"ko")
    spans = get_spans(gzip.compress(b"".join(records)))
    actual = [span.damage or span.record.block for span in spans]
    assert actual == [*BLOCKS[:2], "wrong digest", *BLOCKS[3:]]


def test_streams_gzip_member_with_per_record_size_limit():
    small, large = (
        serialize_record(HEADER_FIELDS, BLOCKS[2] * n, compress=False) for n in (1, 300)
    )
    reader = pa.BufferReader(gzip.compress(small * 200 + large + small * 200, 1))
    tracemalloc.start()
    errors = [span.damage for span in scan(reader, len(small))]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert errors == [None] * 200 + ["too large"] + [None] * 200
    assert peak_bytes < 5 << 20


@settings(deadline=None, max_examples=100)
@given(st.sampled_from([0, 6]), st.floats(0.6, 0.95), st.booleans())
def test_truncated_gzip_member_yields_complete_records_once(level, fraction, has_next):
    member = gzip.compress(
        b"".join(serialize_record(HEADER_FIELDS, block, False) for block in BLOCKS),
        level,
    )
    trailing_blocks = [b"next"] * has_next
    data = (
        member[: int(fraction * len(member))]
        + serialize_record(HEADER_FIELDS, b"next", True) * has_next
    )
    spans = get_spans(data)
    actual = [span.record.block for span in spans if span.record]
    assert actual in (BLOCKS[:4] + trailing_blocks, BLOCKS[:5] + trailing_blocks)
    assert len(spans) == len(actual) + 1


def test_corrupt_gzip_member_yields_only_digest_verified_records():
    records = [
        serialize_record(HEADER_FIELDS, block, compress=False) for block in BLOCKS
    ]
    records[1] = records[1].replace(b"WARC-Block-Digest", b"Note")
    spans = get_spans(gzip.compress(b"".join(records))[:-8] + bytes(8))
    actual = [span.damage or span.record.block for span in spans]
    assert actual == [BLOCKS[0], "bad gzip member", *BLOCKS[2:], "bad gzip member"]


@pytest.mark.parametrize("compress", [True, False])
def test_edge_case_pages_round_trip(spark, tmp_path, compress):
    nested = serialize_record(HEADER_FIELDS, b"inner", compress=False).decode()
    large, small = "é" * 50, "é" * 49 + "x"
    pages = [
        (5, "a b\r\nWARC-Type: x", large),
        (2, None, large),
        (2, None, large),
        (None, "", large),
    ]
    pages += [
        (6, "u", small),
        (7, "u", small),
        (8, "u", None),
        (9, "u", ""),
        (10, "u", nested),
    ]
    pages += [(11, "u" * 100_000, generate_text(0, 400_000))]
    pages_df = spark.createDataFrame(pages, PAGES_SCHEMA).withColumn(
        "digest", F.lit("other")
    )
    output_dir = str(tmp_path / "odd [name]")
    assert write_archives(pages_df, output_dir, compress=compress).agg(
        F.sum("n_records")
    ).first() == (10,)

    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        is_revisit = html == large and page_id != 2
        type_and_ref = ("revisit", 2) if is_revisit else ("response", None)
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    assert rows(page_inventory(read_archives(spark, output_dir))) == sort_rows(expected)
    with pytest.raises(FileExistsError):
        write_archives(pages_df, output_dir)


def test_returns_corrupt_spans_alongside_recovered_records(spark, tmp_path):
    valid = serialize_record(HEADER_FIELDS, b"good", compress=True)
    noise = random.Random(0).randbytes(30_000)
    (tmp_path / "a.warc.gz").write_bytes(noise + valid + valid[:-5])
    (tmp_path / "empty.warc").write_bytes(b"")
    spans_df = read_archives(spark, str(tmp_path)).select(
        "offset", "length", "damage", "payload"
    )
    assert rows(spans_df) == [
        (0, 30_000, "no version line", None),
        (30_000, len(valid), None, b"good"),
        (30_000 + len(valid), len(valid) - 5, "truncated", None),
    ]


def test_empty_input_produces_no_files_or_rows(spark, tmp_path):
    assert (
        write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path)).collect()
        == []
    )
    assert page_inventory(read_archives(spark, str(tmp_path))).collect() == []
