"""The WARC 1.1 record format (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO

_GZIP = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 16


@dataclass
class Record:
    """A WARC record and its byte offset. Field names are lowercased; `problem` holds any error."""

    offset: int
    fields: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    problem: str | None = None


def labelled_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(fields: dict[str, str], block: bytes) -> bytes:
    """Encode a record as a gzip member, adding the block's length and digest to the fields."""
    fields = fields | {
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return zlib.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, wbits=_GZIP
    )


def read_records(archive: BinaryIO) -> Iterator[Record]:
    """Yield the records of an archive in order, holding only one in memory at a time."""
    for offset, member in _iter_gzip_members(archive):
        try:
            if member is None:
                raise ValueError("damaged or truncated gzip member")
            fields, block = _parse_member(member)
            yield Record(offset, fields, _extract_verified_payload(fields, block))
        except ValueError as error:
            yield Record(offset, problem=str(error))


def _iter_gzip_members(archive: BinaryIO) -> Iterator[tuple[int, bytes | None]]:
    """Yield each member's offset and content (None if corrupt), continuing past corrupt members."""
    buffer = b""
    while buffer := buffer or archive.read(_READ_BYTES):
        offset = archive.tell() - len(buffer)
        decompressor = zlib.decompressobj(_GZIP)
        chunks = []
        try:
            while buffer and not decompressor.eof:
                chunks.append(decompressor.decompress(buffer))
                buffer = (
                    decompressor.unused_data
                    if decompressor.eof
                    else archive.read(_READ_BYTES)
                )
        except zlib.error:
            chunks = None
        if chunks is not None and decompressor.eof:
            yield offset, b"".join(chunks)
        else:
            yield offset, None
            buffer = _seek_next_member(archive, offset + 1)


def _seek_next_member(archive: BinaryIO, offset: int) -> bytes:
    archive.seek(offset)
    buffer = b""
    while chunk := archive.read(_READ_BYTES):
        buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
        if (magic_index := buffer.find(_GZIP_MAGIC)) >= 0:
            return buffer[magic_index:]
    return b""


def _parse_member(member: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = member.partition(_BLANK_LINE)
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("no WARC version line")
    split_lines = (line.partition(":") for line in lines)
    fields = {name.strip().lower(): value.strip() for name, _, value in split_lines}
    length = fields.get("content-length", "")
    if not length.isdecimal() or body[int(length) :] != _BLANK_LINE:
        raise ValueError("Content-Length does not frame the record")
    return fields, body[: int(length)]


def _extract_verified_payload(fields: dict[str, str], block: bytes) -> bytes | None:
    """Verify the record's digests and return its payload.

    A revisit record has no payload; its payload digest belongs to the record it refers to.
    """
    _verify_digest(fields, "warc-block-digest", block)
    if fields.get("warc-type") == "revisit":
        return None
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _verify_digest(fields, "warc-payload-digest", payload)
    return payload


def _verify_digest(fields: dict[str, str], field_name: str, data: bytes) -> None:
    if field_name in fields:
        algorithm, _, expected = fields[field_name].lower().partition(":")
        digest = hashlib.new(algorithm.replace("-", ""), data).digest()
        base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
        if expected.rstrip("=") not in (base32_digest, digest.hex()):
            raise ValueError(f"{field_name} does not match")
