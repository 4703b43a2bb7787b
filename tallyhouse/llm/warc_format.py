"""Encode and decode WARC 1.1 records and Zstandard archives with a shared dictionary."""

import base64
import hashlib
import string
import struct
import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import zstandard

# Magic numbers: Zstandard frame, the first of 16 skippable frame types, and WARC dictionary frame.
ZSTD_MAGIC = 0xFD2FB528
SKIPPABLE_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER, _FRAME_HEADER_BYTES = "<II", 8

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_DICTIONARY_BYTES = 110 * 1024
_TRAINING_BYTES = 4 * 1024**2
_MIN_TRAINING_SAMPLES = 16
_READ_BYTES = 16 * 1024


def _sha1(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _encode_uri(url: str | None) -> str:
    """Percent-encode characters that are unsafe in a header line."""
    return quote(url, safe=string.punctuation) if url else _NO_URL


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{_encode_uri(url)} {page_id} {digest}').urn}>"


def format_record(page: dict, date: str) -> bytes:
    """Serialize ``page`` as a response, or as a revisit (no payload) if ``original`` is set."""
    digest = base64.b32encode(page["sha1"]).decode()
    original = page["original"]
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {page['payload_bytes']}\r\n\r\n"
    ).encode() + (b"" if original else page["payload"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["page_id"], original["url"], digest),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    pairs = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in pairs}, body


def parse_record(record: bytes) -> dict:
    """Parse a WARC record. For responses, compute the payload size and verify the SHA-1 digest."""
    fields, body = _split_header(record)
    length = int(fields["content-length"])
    if not record.startswith(b"WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError(
            f"Record {fields.get('warc-record-id')} does not have its stated length."
        )
    is_http = fields.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        _split_header(body[:length]) if is_http else ({}, body[:length])
    )

    algorithm, _, expected_digest = fields.get("warc-payload-digest", "").partition(":")
    if fields["warc-type"] == "revisit":
        payload = None
        size = _parse_optional_int(http_headers.get("content-length"))
        digest = expected_digest
    else:
        size, digest = len(payload), _sha1(payload)
        if algorithm == "sha1" and expected_digest != digest:
            raise ValueError(
                f"Record {fields['warc-record-id']} does not have its stated digest."
            )
    url = fields.get("warc-target-uri", _NO_URL)
    return {
        "page_id": _parse_optional_int(fields.get("page-id")),
        "url": None if url == _NO_URL else url,
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "refers_to": _parse_optional_int(fields.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)


def skippable_header(size: int, magic: int = SKIPPABLE_MAGIC) -> bytes:
    return struct.pack(_FRAME_HEADER, magic, size)


def _train_dictionary(
    records: Sequence[bytes], level: int
) -> zstandard.ZstdCompressionDict:
    """Train a dictionary on evenly spaced records, repeating them if the trainer needs more."""
    total_bytes = sum(map(len, records))
    samples = list(records[:: total_bytes // _TRAINING_BYTES + 1])
    if len(samples) < _MIN_TRAINING_SAMPLES:
        sample_bytes = _TRAINING_BYTES // _MIN_TRAINING_SAMPLES
        samples = [
            samples[i % len(samples)][:sample_bytes]
            for i in range(_MIN_TRAINING_SAMPLES)
        ]
    capacity = min(max(total_bytes // 50, 1024), _DICTIONARY_BYTES)
    return zstandard.train_dictionary(
        capacity, samples, k=256, d=8, split_point=1.0, level=level
    )


def compress_archive(records: Sequence[bytes], level: int) -> bytes:
    """Return a dictionary frame trained on ``records``, followed by one frame per record."""
    dictionary = _train_dictionary(records, level)
    dict_frame = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    header = skippable_header(len(dict_frame), DICTIONARY_MAGIC)
    return b"".join([header, dict_frame, *map(compressor.compress, records)])


def decompress_archive(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield the frame offset, frame length and decompressed bytes of each record."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        magic, size = struct.unpack_from(_FRAME_HEADER, archive, offset)
        if magic & ~0xF == SKIPPABLE_MAGIC:
            end = offset + _FRAME_HEADER_BYTES + size
            if magic == DICTIONARY_MAGIC:
                content = bytes(archive[offset + _FRAME_HEADER_BYTES : end])
                if int.from_bytes(content[:4], "little") == ZSTD_MAGIC:
                    content = zstandard.decompress(content)
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(content)
                )
        else:
            frame = decompressor.decompressobj()
            parts = []
            end = offset
            while not frame.eof:
                if not (compressed := archive[end : end + _READ_BYTES]):
                    raise ValueError(
                        f"The archive ends inside the frame at offset {offset}."
                    )
                parts.append(frame.decompress(compressed))
                end += len(compressed) - len(frame.unused_data)
            yield offset, end - offset, b"".join(parts)
        offset = end
