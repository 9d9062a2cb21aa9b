"""Locate the records in a WARC file (ISO 28500), uncompressed or with one gzip member per record.

Files and records are read in chunks, so memory usage is independent of their size.
"""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from io import SEEK_END
from itertools import chain
from typing import BinaryIO, NamedTuple

CHUNK_BYTES = 8 * 1024

_GZIP, _PLAIN = b"\x1f\x8b\x08", b"WARC/"
_RECORD_START = re.compile(_GZIP + b"|" + _PLAIN)
_HEADER = re.compile(rb"WARC/\d\.\d+\r\n((?:[^\r\n]+\r\n)+)\r\n")
_RECORD_END = b"\r\n\r\n"
_HEADER_LIMIT_BYTES = 1024 * 1024
_DECOMPRESS_CHUNK_BYTES = 256 * 1024
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}

HeaderFields = dict[str, str]


class ArchiveSegment(NamedTuple):
    """A byte range of a file: a valid record with header `fields`, or corrupt data with none."""

    offset: int
    end: int
    fields: HeaderFields | None


def split_archive(file: BinaryIO) -> Iterator[ArchiveSegment]:
    """Split a file into segments covering every byte, resynchronizing after corrupt data.

    A record is valid if it has its declared length and passes its gzip checksum and block digest,
    when present. Field names are lowercased. The caller may read the file between segments.
    """
    last_end = position = 0
    size = file.seek(0, SEEK_END)
    while position < size:
        start_match = _RECORD_START.search(next(_read_chunks(file, position), b""))
        if start_match is None:
            position += CHUNK_BYTES - len(_PLAIN)
            continue
        read = _read_gzip_member if start_match[0] == _GZIP else _read_plain_record
        record = read(file, position + start_match.start())
        if record is None:
            position += start_match.end()
            continue
        if record.offset > last_end:
            yield ArchiveSegment(last_end, record.offset, None)
        yield record
        last_end = position = record.end
    if last_end < size:
        yield ArchiveSegment(last_end, size, None)


def hash_raw_segment(file: BinaryIO, segment: ArchiveSegment) -> bytes:
    """Return the SHA-256 of a segment's raw bytes, as stored in the file."""
    digest = hashlib.sha256()
    file.seek(segment.offset)
    for position in range(segment.offset, segment.end, CHUNK_BYTES):
        digest.update(file.read(min(CHUNK_BYTES, segment.end - position)))
    return digest.digest()


def _read_chunks(file: BinaryIO, offset: int) -> Iterator[bytes]:
    file.seek(offset)
    while chunk := file.read(CHUNK_BYTES):
        yield chunk


def _read_plain_record(file: BinaryIO, offset: int) -> ArchiveSegment | None:
    record = _read_record(_read_chunks(file, offset))
    return record and ArchiveSegment(offset, offset + record.end, record.fields)


def _read_gzip_member(file: BinaryIO, offset: int) -> ArchiveSegment | None:
    decompressor = zlib.decompressobj(wbits=31)

    def decompress_chunks() -> Iterator[bytes]:
        file.seek(offset)
        while not decompressor.eof and (
            compressed := decompressor.unconsumed_tail or file.read(CHUNK_BYTES)
        ):
            yield decompressor.decompress(compressed, _DECOMPRESS_CHUNK_BYTES)

    chunks = decompress_chunks()
    try:
        record = _read_record(chunks)
        # The checksum is in the gzip trailer, which may be in a later chunk than the record's end.
        is_complete = record and (
            decompressor.eof or any(decompressor.eof for _ in chunks)
        )
    except zlib.error:
        return None
    end = file.tell() - len(decompressor.unused_data)
    return ArchiveSegment(offset, end, record.fields) if is_complete else None


def _read_record(chunks: Iterator[bytes]) -> ArchiveSegment | None:
    """Parse the record at the start of `chunks`, or return None if it is invalid."""
    buffer = b""
    for chunk in chunks:
        buffer += chunk
        if (
            _RECORD_END in buffer[-len(chunk) - len(_RECORD_END) :]
            or len(buffer) > _HEADER_LIMIT_BYTES
        ):
            break
    header = _HEADER.match(buffer, 0, _HEADER_LIMIT_BYTES)
    if header is None:
        return None
    lines = (
        line.partition(":") for line in header[1].decode(errors="replace").split("\r\n")
    )
    fields = {name.lower(): value.strip() for name, colon, value in lines if colon}
    if not re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", "")):
        return None
    length = int(fields["content-length"])
    block_chunks = chain([buffer[header.end() :]], chunks)
    if not _is_valid_block(block_chunks, length, fields.get("warc-block-digest", "")):
        return None
    return ArchiveSegment(0, header.end() + length + len(_RECORD_END), fields)


def _is_valid_block(chunks: Iterator[bytes], length: int, labelled_digest: str) -> bool:
    """Validate a block's terminator and, if present and supported, its Base32 or hex digest."""
    algorithm, _, expected = labelled_digest.lower().partition(":")
    digest = hashlib.new(algorithm) if algorithm in _DIGEST_ALGORITHMS else None
    trailer = b""
    for chunk in chunks:
        if digest:
            digest.update(chunk[:length])
        trailer += chunk[length : length + len(_RECORD_END)]
        length = max(length - len(chunk), 0)
        if len(trailer) >= len(_RECORD_END):
            break
    return trailer.startswith(_RECORD_END) and (
        not digest or _digest_matches(expected, digest.digest())
    )


def _digest_matches(expected: str, digest: bytes) -> bool:
    expected = expected.rstrip("=")
    return expected == digest.hex() or expected == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
