"""Round-trip tests for WARC archives. All pages and corrupt records are synthetic."""

import base64
import hashlib
import io
import struct

import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st

from demandloom.llm.warc import archive_pages, read_archives, write_archives
from demandloom.llm.warc_format import (
    Record,
    WarcError,
    compress_archive,
    format_record,
    parse_record,
    read_archive,
)
from tests.llm.corpus import read, make_dirty_rows, random_words
from tests.support import assert_same_rows, make_df

PAGES_SCHEMA = "page_id long, url string, html string"
FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2024-01-01",
}
BLOCKS = [" ".join(random_words(n, 80)).encode() for n in range(40)]
RECORDS = [format_record(FIELDS, block) for block in BLOCKS]
ARCHIVE = compress_archive(RECORDS)


def read_blocks(archive, max_bytes=10**6):
    records = [record for _, record in read_archive(archive, max_bytes)]
    return [record.block if isinstance(record, Record) else None for record in records]


def build_expected_index(pages):
    first_id_by_payload = {}
    for page in sorted(pages, key=lambda page: page["page_id"]):
        page_id = page["page_id"]
        payload = (page["html"] or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *type_and_ref


def test_archives_sample_pages(spark, data_dir):
    assert_same_rows(
        archive_pages(spark, data_dir), build_expected_index(read(data_dir, "pages"))
    )


def test_archives_edge_case_pages_and_many_duplicates(spark, tmp_path):
    bodies = [
        None,
        "",
        "é𠮷\x00",
        "\r\n\r\nWARC/1.1\r\n\r\n",
        "x" * 3_000_000,
        *["same"] * 100,
    ] * 2
    urls = [None, "", "http://a.example/ b\r\nWARC-Type: forged", "http://é.example/"]
    pages = [(100 - n, urls[n % 4], html) for n, html in enumerate(bodies)]
    make_dirty_rows(make_df(spark, PAGES_SCHEMA, pages), "page_id").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    expected = build_expected_index(
        {"page_id": page_id, "html": html} for page_id, _, html in pages
    )
    assert_same_rows(archive_pages(spark, str(tmp_path)), expected)


def test_payloads_round_trip_and_files_are_standard_zstd(spark, tmp_path):
    bodies = [block.decode() for block in BLOCKS] + ["tiny", "tiny"]
    pages = [(n, f"http://example.com/{n}", html) for n, html in enumerate(bodies)]
    pages_df = make_df(spark, PAGES_SCHEMA, pages).coalesce(1)
    output_dir = tmp_path / "crawl"
    write_archives(pages_df, str(output_dir), min_revisit_bytes=5, archive_bytes=20_000)
    actual_df = read_archives(spark, str(output_dir)).selectExpr(
        "url", "string(payload)"
    )
    assert_same_rows(actual_df, [page[1:] for page in pages])

    first_path, _ = sorted(output_dir.glob("*.warc.zst"))
    data = first_path.read_bytes()
    magic, size = struct.unpack("<II", data[:8])
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + size]))
    reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
        io.BytesIO(data), 2**16, True
    )
    assert magic == 0x184D2A5D and reader.read().startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    )


def test_empty_input_round_trips(spark, tmp_path):
    write_archives(make_df(spark, PAGES_SCHEMA, []), f"{tmp_path}/crawl")
    assert read_archives(spark, f"{tmp_path}/crawl").isEmpty()


def test_truncated_archive_raises_if_strict_else_returns_error_row(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes(ARCHIVE[:-9])
    with pytest.raises(
        Exception, match=r"cut.warc.zst at byte \d+: The archive ends inside"
    ):
        read_archives(spark, str(tmp_path)).count()
    has_error_df = read_archives(spark, str(tmp_path), strict=False).selectExpr(
        "error IS NOT NULL"
    )
    assert_same_rows(has_error_df, [(False,)] * 39 + [(True,)])


def test_reads_uncompressed_dictionary_extension_frames_and_unknown_content_size():
    dictionary = zstandard.train_dictionary(2000, RECORDS)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    dictionary_frame = (
        struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary.as_bytes()
    )
    frames = (struct.pack("<II", 0x184D2A51, 2) + b"hi").join(
        map(compressor.compress, RECORDS)
    )
    assert read_blocks(dictionary_frame + frames) == BLOCKS
    assert read_blocks(frames) == [None] * len(BLOCKS)


def test_enforces_decompressed_frame_size_limit():
    archive = compress_archive([format_record(FIELDS, bytes(10**6)), RECORDS[0]])
    assert read_blocks(archive, 10**5) == [None, BLOCKS[0]]


@given(st.integers(1, 2000), st.integers(1, 255))
def test_corrupt_byte_affects_at_most_one_record(offset_from_end, xor_mask):
    corrupted = bytearray(ARCHIVE)
    corrupted[-offset_from_end] ^= xor_mask
    actual = read_blocks(bytes(corrupted))
    assert len(actual) == len(BLOCKS) and actual.count(None) <= 1
    assert all(block in (None, expected) for block, expected in zip(actual, BLOCKS))


@pytest.mark.parametrize(
    ("right", "wrong", "message"),
    [
        (b"WARC/1.1", b"WARC/9.9", "version"),
        (b"WARC-Type:", b"WARC Type:", "header line"),
        (b"WARC-Record-ID", b"Other", "warc-record-id"),
        (b"2024-01-01", b"Monday", "WARC-Date"),
        (b"Length: 4", b"Length: 3", "Content-Length"),
        (b"Length: 4", b"Length: +4", "Content-Length"),
        (b"body\r\n\r\n", b"body", "Content-Length"),
        (b"body\r\n\r\n", b"body\r\n\r\n" + RECORDS[0], "Content-Length"),
        (b"body", b"bodY", "warc-block-digest"),
        (
            b"WARC-Block-Digest: sha1:",
            b"WARC-Payload-Digest: sha1:A",
            "warc-payload-digest",
        ),
    ],
)
def test_rejects_malformed_records(right, wrong, message):
    record = format_record(FIELDS | {"Note": "folded\r\n\tline"}, b"body")
    assert parse_record(record).fields["note"] == "folded line"
    with pytest.raises(WarcError, match=message):
        parse_record(record.replace(right, wrong))
