"""Parse and serialize WARC records (ISO 28500), uncompressed or as one gzip member per record."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Mapping
from typing import BinaryIO, NamedTuple

WARC_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_RECORD_END = b"\r\n\r\n"
_FIELD_PATTERN = re.compile(rb"([!-9;-~]+):(.*)\r\n")
_HTTP_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_GZIP_WBITS = 31
_GZIP_LEVEL = 3
_CHUNK_BYTES = 8192
_MAX_LINE_BYTES = 16 * 1024**2


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, content block, and end offset."""

    fields: dict[str, str]
    block: bytes
    successor: int

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers stripped. Transfer encodings are not decoded."""
        if (
            not self.fields.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return self.block
        separator = _HTTP_HEADER_END_PATTERN.search(self.block)
        return self.block[separator.end() :] if separator else b""


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, the conventional format for web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(
    fields: Mapping[str, object], block: bytes, compressed: bool
) -> bytes:
    """Serialize a record, omitting fields whose value is None and adding `Content-Length`."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    record = b"".join([header.encode(), block, _RECORD_END])
    return zlib.compress(record, _GZIP_LEVEL, _GZIP_WBITS) if compressed else record


def parse_record(
    file: BinaryIO,
    offset: int,
    file_size: int,
    compressed: bool,
    with_block: bool = True,
) -> Record | None:
    """Parse the record at `offset`, or return None if no complete record starts there."""
    file.seek(offset)
    if compressed:
        return _parse_gzip_member(file, with_block)
    fields = (
        _parse_fields(file)
        if file.read(len(_VERSION_LINES[0])) in _VERSION_LINES
        else {}
    )
    if not re.fullmatch("[0-9]{1,18}", length := fields.get("content-length", "")):
        return None
    block_end = file.tell() + int(length)
    if block_end > file_size:
        return None
    block = file.read(int(length)) if with_block else b""
    file.seek(block_end)
    return Record(fields, block, file.tell()) if file.read(4) == _RECORD_END else None


def _parse_fields(file: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the blank line. Return an empty dict if any line is malformed."""
    fields, name = {}, None
    while (line := file.readline(_MAX_LINE_BYTES)) != b"\r\n":
        if name and line.startswith((b" ", b"\t")):
            fields[name] += " " + line.strip().decode(errors="replace")
        elif match := _FIELD_PATTERN.fullmatch(line):
            name = match[1].decode().lower()
            fields[name] = match[2].strip().decode(errors="replace")
        else:
            return {}
    return fields


def _parse_gzip_member(file: BinaryIO, with_block: bool) -> Record | None:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    while not decompressor.eof:
        chunk = file.read(_CHUNK_BYTES)
        try:
            content += decompressor.decompress(chunk)
        except zlib.error:
            return None
        if not chunk or not WARC_MAGIC.startswith(content[: len(WARC_MAGIC)]):
            return None
    record = parse_record(io.BytesIO(content), 0, len(content), False, with_block)
    if record is None or record.successor != len(content):
        return None
    return record._replace(successor=file.tell() - len(decompressor.unused_data))
