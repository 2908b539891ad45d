"""Encode and parse WARC records (ISO 28500), with one gzip member per record."""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

# The first bytes of every gzip member.
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length\s*:\s*([0-9]{1,18})", re.IGNORECASE
)
_READ_BYTES = 32 << 10


class Record(NamedTuple):
    """A parsed WARC record with lowercase header names. `problem` holds the error message if it is corrupt."""

    offset: int
    headers: dict[str, str]
    payload: bytes | None = None
    problem: str | None = None


def encode(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a gzip member, adding its length and block digest and omitting headers set to `None`."""
    fields = {
        **headers,
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return gzip.compress(
        header_text.encode() + _BLANK_LINE + block + _BLANK_LINE,
        compresslevel=6,
        mtime=0,
    )


def format_sha1_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def read(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of an archive in order, holding one in memory at a time.

    A member that cannot be decompressed is reported once, and reading resumes at the next valid member.
    """
    offset, buffer, is_resyncing = 0, b"", False
    while buffer or (buffer := stream.read(_READ_BYTES)):
        try:
            content, buffer = _inflate(stream, buffer)
        except (zlib.error, EOFError) as error:
            if not is_resyncing:
                yield Record(offset, {}, problem=f"unreadable gzip member: {error}")
            buffer, is_resyncing = _seek_next_member(stream, offset + 1), True
        else:
            yield _parse_record(offset, content)
            is_resyncing = False
        offset = stream.tell() - len(buffer)


def _inflate(stream: BinaryIO, buffer: bytes) -> tuple[bytes, bytes]:
    """Decompress the gzip member that starts in `buffer`, returning its content and any bytes read past its end.

    Chunks beyond Content-Length are discarded, so an archive compressed as one member is never fully held in memory.
    """
    decompressor = zlib.decompressobj(wbits=zlib.MAX_WBITS | 16)
    content = bytearray(decompressor.decompress(buffer))
    while not decompressor.eof:
        if not (chunk := stream.read(_READ_BYTES)):
            raise EOFError("the file ends within it")
        decompressed = decompressor.decompress(chunk)
        if not _exceeds_content_length(content):
            content += decompressed
    return bytes(content), decompressor.unused_data


def _exceeds_content_length(content: bytearray) -> bool:
    header_end = max(content.find(_BLANK_LINE), 0)
    length_match = _CONTENT_LENGTH_PATTERN.search(content, 0, header_end)
    return bool(length_match) and len(content) > header_end + int(
        length_match[1]
    ) + 2 * len(_BLANK_LINE)


def _seek_next_member(stream: BinaryIO, offset: int) -> bytes:
    stream.seek(offset)
    buffer = b""
    while chunk := stream.read(_READ_BYTES):
        buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
        if (member_start := buffer.find(_GZIP_MAGIC)) >= 0:
            return buffer[member_start:]
    return b""


def _parse_record(offset: int, content: bytes) -> Record:
    header_bytes, _, body = content.partition(_BLANK_LINE)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    if not version.startswith("WARC/"):
        return Record(offset, {}, problem="not a WARC record")
    headers = {
        name.strip().lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = headers.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length) or body[int(length) :] != _BLANK_LINE:
        return Record(
            offset, headers, problem="Content-Length does not frame the block"
        )

    block = body[: int(length)]
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    digest_inputs = {"warc-block-digest": block}
    # Skip the payload digest for revisit and truncated records, since it covers content they do not contain.
    if headers.get("warc-type") != "revisit" and "warc-truncated" not in headers:
        digest_inputs["warc-payload-digest"] = payload
    mismatches = [
        name
        for name, data in digest_inputs.items()
        if name in headers and not _digest_matches(headers[name], data)
    ]
    return Record(
        offset,
        headers,
        payload,
        f"{mismatches[0]} does not match" if mismatches else None,
    )


def _digest_matches(expected_digest: str, data: bytes) -> bool:
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, data).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
