"""Serialization and corruption-tolerant parsing of WARC records (ISO 28500)."""

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass
from itertools import chain, islice, takewhile

import pyarrow as pa

BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC, GZIP_FORMAT = b"\x1f\x8b\x08", 31
VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
RECORD_START = re.compile(b"|".join(map(re.escape, (GZIP_MAGIC, *VERSION_LINES))))
VERSION_LINE = re.compile(b"|".join(map(re.escape, VERSION_LINES)))
REQUIRED_FIELDS = frozenset(
    {"warc-type", "warc-record-id", "warc-date", "content-length"}
)
FOLDED_LINE = re.compile(r"\r\n[ \t]+")
DIGESTS = ("md5", "sha1", "sha256", "sha512")
BAD_MEMBER = "bad gzip member"
READ_AHEAD, STEP = 1 << 20, 1 << 13


class CorruptRecordError(Exception):
    """Raised when no valid record starts at an offset. The message names the failed check."""


@dataclass(frozen=True)
class Record:
    """A WARC record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block, with the headers stripped if it is an HTTP message."""
        is_http = (
            self.fields.get("content-type", "").lower().startswith("application/http")
        )
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


@dataclass(frozen=True)
class Span:
    """A byte range in an archive: either a record, or corrupt data and its first error."""

    offset: int
    length: int
    record: Record | None = None
    damage: str | None = None


# The spans read at an offset, their end offset, and any corruption known to follow them.
ReadResult = tuple[Iterable[Span], int, str | None]


def serialize_record(fields: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialize a record with its length and block digest, optionally as a single gzip member."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    header = "\r\n".join(f"{name}: {value}" for name, value in fields.items()).encode()
    record = b"".join([VERSION_LINES[-1], header, BLANK_LINE, block, BLANK_LINE])
    return zlib.compress(record, 1, GZIP_FORMAT) if compress else record


def scan(file: pa.NativeFile, max_record_bytes: int) -> Iterator[Span]:
    """Yield the records and corrupt ranges that together cover the file, in order.

    After a failed check, the scan resyncs at the next gzip member or version line that passes all
    checks. A member's decompressed bytes are scanned the same way. Records and corrupt ranges in
    one member share its offset and length. The size limit is per record, and members are streamed.

    A truncated member yields the records before the truncation. A member that gzip reports as
    corrupt may have bad bytes anywhere, so it yields only records verified by a block digest.
    """
    return _scan(_BufferedSource(file), RECORD_START, _read_at, max_record_bytes)


class _BufferedSource:
    """Random-access file reader with a read-ahead buffer."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._start = 0
        self._buffer = b""
        self.size = file.size()

    def read(self, start: int, length: int) -> bytes:
        start, end = min(start, self.size), min(start + length, self.size)
        if start < self._start or end > self._start + len(self._buffer):
            read_size = min(max(length, READ_AHEAD), self.size - start)
            self._start, self._buffer = start, self._file.read_at(read_size, start)
        return self._buffer[start - self._start : end - self._start]

    def search(self, pattern: re.Pattern, start: int, end: int) -> int:
        """Return the offset of the first match in ``[start, end)``, or ``end`` if there is none."""
        for offset in range(start, end, STEP):
            if match := pattern.search(self.read(offset, STEP + len(VERSION_LINES[0]))):
                return min(offset + match.start(), end)
        return end

    def forget_before(self, place: int) -> None:
        """Signal that bytes before offset ``place`` won't be read again and can be discarded."""


class _GzipMember(_BufferedSource):
    """Reader over a gzip member's decompressed bytes, up to any error recorded in ``damage``.

    A first pass computes the size. Small members stay buffered; larger ones are decompressed again
    as they are read.
    """

    def __init__(self, source: _BufferedSource, place: int):
        self.size, self.end, self.damage = 0, place, None
        self._start, self._buffer = 0, bytearray()
        try:
            for chunk, end in _inflate(source, place):
                self.size, self.end = self.size + len(chunk), end
                if self.size <= READ_AHEAD:
                    self._buffer += chunk
        except CorruptRecordError as error:
            self.damage = str(error)
        if self.size > READ_AHEAD:
            self._buffer.clear()
        self._pieces = _inflate(source, place)

    def read(self, start: int, length: int) -> bytes:
        end = min(start + length, self.size)
        while self._start + len(self._buffer) < end:
            self._buffer += next(self._pieces)[0]
        return bytes(memoryview(self._buffer)[start - self._start : end - self._start])

    def forget_before(self, place: int) -> None:
        n_consumed = min(place - self._start, len(self._buffer))
        del self._buffer[:n_consumed]
        self._start += n_consumed


def _scan(
    source: _BufferedSource,
    start_re: re.Pattern,
    read_fn: Callable[..., ReadResult],
    limit: int,
) -> Iterator[Span]:
    offset, gap = 0, None
    while offset < source.size:
        source.forget_before(offset)
        try:
            spans, end, trailing_error = read_fn(source, offset, limit)
        except CorruptRecordError as error:
            gap = gap or (offset, str(error))
            offset = source.search(
                start_re, offset + 1, min(offset + READ_AHEAD, source.size)
            )
            continue
        if gap:
            yield Span(gap[0], offset - gap[0], damage=gap[1])
        yield from spans
        offset = end
        gap = (end, trailing_error) if trailing_error else None
    if gap:
        yield Span(gap[0], source.size - gap[0], damage=gap[1])


def _read_at(source: _BufferedSource, place: int, limit: int) -> ReadResult:
    if source.read(place, len(GZIP_MAGIC)) != GZIP_MAGIC:
        return _read_plain(source, place, limit)
    member = _GzipMember(source, place)
    spans = _member_spans(member, limit)
    if member.damage:
        last = max(
            (span for span in spans if span.record),
            key=lambda s: s.offset,
            default=None,
        )
        # Reject a record that fills an entire corrupt member, even if the record itself parses.
        if last is None or last.length == member.size:
            raise CorruptRecordError(member.damage)
        end = _find_resync_offset(source, place, last.offset + last.length)
        rescanned_spans = _member_spans(_GzipMember(source, place), limit)
        spans = takewhile(lambda span: span.offset <= last.offset, rescanned_spans)
    else:
        first_spans = list(islice(spans, 2))
        if not any(span.record for span in first_spans):
            raise CorruptRecordError(
                first_spans[0].damage if first_spans else "no version line"
            )
        spans, end = chain(first_spans, spans), member.end
    return (
        (Span(place, end - place, s.record, s.damage) for s in spans),
        end,
        member.damage,
    )


def _read_plain(source: _BufferedSource, place: int, limit: int) -> ReadResult:
    record, end = _parse_record(source, place, limit)
    return [Span(place, end - place, record)], end, None


def _member_spans(member: _GzipMember, limit: int) -> Iterator[Span]:
    for span in _scan(member, VERSION_LINE, _read_plain, limit):
        if span.record and member.damage == BAD_MEMBER:
            algorithm = span.record.fields.get("warc-block-digest", "").partition(":")[
                0
            ]
            if algorithm.lower() not in DIGESTS:
                span = Span(span.offset, span.length, damage=BAD_MEMBER)
        yield span


def _inflate(source: _BufferedSource, place: int) -> Iterator[tuple[bytes, int]]:
    """Yield a gzip member's decompressed chunks, each with the source offset reached so far."""
    decompressor = zlib.decompressobj(GZIP_FORMAT)
    while not decompressor.eof:
        if not (compressed := source.read(place, STEP)):
            raise CorruptRecordError("truncated")
        checkpoint = decompressor.copy()
        try:
            chunk = decompressor.decompress(compressed)
        except zlib.error as error:
            # A failed call returns no partial output, so replay byte by byte up to the error.
            with suppress(zlib.error):
                for i in range(len(compressed)):
                    yield checkpoint.decompress(compressed[i : i + 1]), place + i + 1
            raise CorruptRecordError(BAD_MEMBER) from error
        place += len(compressed) - len(decompressor.unused_data)
        yield chunk, place


def _find_resync_offset(source: _BufferedSource, start: int, size: int) -> int:
    """Return a source offset just before a corrupt member's output reaches ``size`` bytes.

    Decompression may have overrun into the next member. Searching from this offset finds that
    member without re-reading any record that the corrupt member stores uncompressed.
    """
    decompressor = zlib.decompressobj(GZIP_FORMAT)
    offset = start
    remaining = size - 1
    while remaining:
        compressed = source.read(offset, STEP)
        remaining -= len(decompressor.decompress(compressed, remaining))
        offset += len(compressed) - len(decompressor.unconsumed_tail)
    return max(offset - len(VERSION_LINES[0]), start + 1)


def _parse_record(
    source: _BufferedSource, place: int, limit: int
) -> tuple[Record, int]:
    if (version := source.read(place, len(VERSION_LINES[0]))) not in VERSION_LINES:
        raise CorruptRecordError("no version line")
    header_start = place + len(version)
    max_end = min(place + limit, source.size)
    if (
        header_end := source.search(re.compile(BLANK_LINE), header_start, max_end)
    ) == max_end:
        raise CorruptRecordError("truncated" if max_end == source.size else "too large")
    fields = _parse_fields(source.read(header_start, header_end - header_start))

    block_start = header_end + len(BLANK_LINE)
    length = int(fields["content-length"])
    end = block_start + length + len(BLANK_LINE)
    if end > max_end:
        raise CorruptRecordError("truncated" if end > source.size else "too large")
    if source.read(block_start + length, len(BLANK_LINE)) != BLANK_LINE:
        raise CorruptRecordError("wrong length")
    block = source.read(block_start, length)
    _check_digest(fields.get("warc-block-digest", ""), block)
    return Record(fields, block), end


def _parse_fields(header: bytes) -> dict[str, str]:
    lines = FOLDED_LINE.sub(" ", header.decode(errors="replace")).split("\r\n")
    entries = [line.partition(":") for line in lines]
    fields = {name.lower(): value.strip(" \t") for name, _, value in entries}
    # A truncated header runs into the next record's header, which produces duplicate fields.
    required = sorted(
        name.lower() for name, _, _ in entries if name.lower() in REQUIRED_FIELDS
    )
    is_complete = required == sorted(REQUIRED_FIELDS) and all(
        colon for _, colon, _ in entries
    )
    if not is_complete or not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise CorruptRecordError("bad header")
    return fields


def _check_digest(digest_field: str, block: bytes) -> None:
    algorithm, _, expected = digest_field.lower().partition(":")
    if algorithm in DIGESTS:
        digest = hashlib.new(algorithm, block).digest()
        if expected != digest.hex():
            if expected.rstrip("=") != base64.b32encode(digest).decode().lower().rstrip(
                "="
            ):
                raise CorruptRecordError("wrong digest")
