"""Tests for reading and writing WARC archives. All pages and archive corruption are synthetic."""

import base64
import hashlib
import random
import struct

import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.warc import read_archives, write_archives
from tallyhouse.llm.warc_format import (
    compress_archive,
    decompress_archive,
    format_record,
    parse_record,
)
from tests.llm.support import generate_text, read_stored_columns, with_clashing_columns
from tests.support import make_df, sort_rows, rows

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def compute_length_and_digest(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_response_record(payload):
    page = {"page_id": 1, "url": None, "original": None, "payload": payload}
    page |= {"payload_bytes": len(payload), "sha1": hashlib.sha1(payload).digest()}
    return format_record(page, "2020-01-01T00:00:00Z")


def test_sample_round_trips_through_archives(spark, sample_dir):
    assert rows(queries.archived_pages(spark, sample_dir)) == sorted(
        (page_id, *compute_length_and_digest(html), "response", None)
        for page_id, html in read_stored_columns(sample_dir, "pages", "page_id", "html")
    )


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path):
    edge_case_html = "é😀\r\n\r\nWARC/1.1\r\n\x00\n"
    long_html = generate_text(1, 300_000)
    pages = [
        (1, "http://a.example/", edge_case_html),
        (5, "http://b.example/\r\nX: é", edge_case_html),
    ]
    pages += [
        (None, None, edge_case_html),
        (2, "", None),
        (3, None, ""),
        (4, "u", long_html),
        (4, "u", long_html),
    ]
    archive_dir = str(tmp_path / "archives")
    write_archives(
        with_clashing_columns(make_df(spark, PAGE_SCHEMA, pages), "payload", "key"),
        archive_dir,
    )

    records = read_archives(spark, archive_dir).toArrow()
    assert rows(records, "page_id", "record_type", "refers_to", "url", "payload") == [
        (1, "revisit", 5, "http://a.example/", None),
        (2, "revisit", 3, None, None),
        (3, "response", None, None, b""),
        *[(4, "response", None, "u", long_html.encode())] * 2,
        (
            5,
            "response",
            None,
            "http://b.example/%0D%0AX:%20%C3%A9",
            edge_case_html.encode(),
        ),
        (None, "revisit", 5, None, None),
    ]
    assert rows(records, "page_id", "payload_bytes", "payload_digest") == sort_rows(
        (page_id, *compute_length_and_digest(html)) for page_id, _, html in pages
    )


def test_payloads_below_size_threshold_are_not_deduplicated(spark, tmp_path):
    pages_df = make_df(
        spark,
        PAGE_SCHEMA,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
    )
    write_archives(pages_df, str(tmp_path / "archives"), revisit_from_bytes=3)
    records_df = read_archives(spark, str(tmp_path / "archives"))
    assert rows(records_df, "page_id", "refers_to") == [
        (1, None),
        (2, None),
        (3, 4),
        (4, None),
    ]


def test_records_decompress_independently_with_embedded_dictionary(
    spark, sample_dir, tmp_path
):
    archive_dir = tmp_path / "archives"
    write_archives(
        queries.read_table(spark, sample_dir, "pages"),
        str(archive_dir),
        archive_bytes=400_000,
    )
    assert len(list(archive_dir.glob("*.warc.zst"))) == 3

    size_without_dict = 0
    index_df = read_archives(spark, str(archive_dir))
    for name, offset, length, payload in rows(
        index_df, "archive", "offset", "length", "payload"
    ):
        content = (archive_dir / name.rpartition("/")[2]).read_bytes()
        magic, size = struct.unpack_from("<II", content)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            content[offset : offset + length]
        )
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            payload + b"\r\n\r\n"
        )
        size_without_dict += len(zstandard.compress(record, 6))
    assert (
        sum(path.stat().st_size for path in archive_dir.glob("*.warc.zst"))
        < 0.8 * size_without_dict
    )


@given(st.lists(st.integers(0, 40_000), min_size=1, max_size=40))
def test_archives_round_trip_with_arbitrary_record_sizes(sizes):
    records = [
        make_response_record(random.Random(size).randbytes(size)) for size in sizes
    ]
    archive = memoryview(compress_archive(records, 3))
    assert [record for *_, record in decompress_archive(archive)] == records


def test_corrupt_data_raises_value_error():
    record = make_response_record(b"payload")
    with pytest.raises(ValueError, match="ends inside"):
        list(decompress_archive(memoryview(compress_archive([record], 3)[:-5])))
    with pytest.raises(ValueError, match="digest"):
        parse_record(record.replace(b"payload", b"paylord"))
    with pytest.raises(ValueError, match="length"):
        parse_record(record.replace(b"payload", b"pay"))


def test_empty_input(spark, tmp_path):
    write_archives(make_df(spark, PAGE_SCHEMA, []), str(tmp_path / "archives"))
    assert rows(read_archives(spark, str(tmp_path / "archives"))) == []
