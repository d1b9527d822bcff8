"""Serialize and parse WARC records and Zstandard archives with one record per frame.

An archive may start with a skippable frame containing the dictionary, optionally compressed, for
all its other frames. Any other skippable frames are extensions, which readers ignore.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import zstandard

# Zstandard and WARC format constants: magic numbers and mandatory header fields.
_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
_DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
_SKIPPABLE = re.compile(rb"[\x50-\x5f]\x2a\x4d\x18(.{4})", re.DOTALL)
EMPTY_EXTENSION_FRAME = b"\x50\x2a\x4d\x18\x00\x00\x00\x00"
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_BLANK_LINE = b"\r\n\r\n"

_FIELD = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):[ \t]*(.*)", re.DOTALL)
_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d+)?)?Z)?)?)?")
_DICTIONARY_BYTES = 32 * 2**10
_DICTIONARY_SAMPLES = 256


class WarcError(ValueError):
    """An archive or one of its records is malformed."""


class Record(NamedTuple):
    """A WARC record: header ``fields`` keyed by lowercase name, and a content ``block``."""

    fields: dict[str, str]
    block: bytes

    def split_block(self) -> tuple[bytes, bytes]:
        """Split the block into its HTTP header (empty for non-HTTP content) and payload."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return b"", self.block
        header, _, payload = self.block.partition(_BLANK_LINE)
        return header, payload


def sha1_base32(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest that follows ``sha1:`` in WARC digest fields."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, appending the block's digest and length to the header fields."""
    fields = {**fields, "WARC-Block-Digest": f"sha1:{sha1_base32(block)}"}
    lines = [f"{name}: {value}" for name, value in fields.items()]
    header = "\r\n".join([_VERSIONS[-1], *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(data: bytes) -> Record:
    """Parse and validate exactly one WARC record.

    Raises:
        WarcError: If the header is malformed, or the length or a SHA-1 digest doesn't match.
    """
    header, _, body = data.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in _VERSIONS:
        raise WarcError(f"Unknown version {version[:20]!r}")
    matches = [_FIELD.fullmatch(line) for line in lines]
    if not all(matches):
        raise WarcError("Malformed header line")
    fields = {match[1].lower(): match[2].rstrip(" \t") for match in matches}
    if missing := [name for name in _MANDATORY_FIELDS if not fields.get(name)]:
        raise WarcError(f"Missing fields {missing}")
    if not _DATE.fullmatch(fields["warc-date"]):
        raise WarcError("Malformed WARC-Date")
    record = Record(fields, body.removesuffix(_BLANK_LINE))
    expected_length = fields["content-length"].lstrip("0") or "0"
    if not body.endswith(_BLANK_LINE) or expected_length != str(len(record.block)):
        raise WarcError("Content-Length doesn't match the block")
    _check_digest(fields, "warc-block-digest", record.block)
    is_complete = fields.keys().isdisjoint(["warc-truncated", "warc-segment-number"])
    if is_complete and fields["warc-type"] != "revisit":
        _check_digest(fields, "warc-payload-digest", record.split_block()[1])
    return record


def compress_archive(records: Sequence[bytes]) -> bytes:
    """Compress each record into its own frame, prepending a dictionary trained on a sample."""
    step = len(records) // _DICTIONARY_SAMPLES + 1
    samples = [record[:_DICTIONARY_BYTES] for record in records[::step]]
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=512, d=8, f=16
        )
    except zstandard.ZstdError:
        # Training fails with too few records. The dictionary is optional, so omit it.
        dictionary, dictionary_frame = None, b""
    else:
        dict_data = zstandard.compress(dictionary.as_bytes())
        dictionary_frame = (
            _DICTIONARY_MAGIC + struct.pack("<I", len(dict_data)) + dict_data
        )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    return b"".join([dictionary_frame, *map(compressor.compress, records)])


def read_archive(
    data: bytes, max_record_bytes: int
) -> Iterator[tuple[int, Record | WarcError]]:
    """Yield each frame's offset with its parsed record or error.

    After a corrupt frame, reading resumes at the next magic number. Decompressed size is limited to
    ``max_record_bytes``; larger frames are reported the same way as corrupt ones.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while 0 <= offset < len(data):
        end = None
        try:
            frame = data[offset : _find_frame_end(data, offset)]
            if frame.startswith(_FRAME_MAGIC):
                content, end = _decompress_frame(
                    decompressor, frame, max_record_bytes
                ), offset + len(frame)
                yield offset, parse_record(content)
            elif frame.startswith(_DICTIONARY_MAGIC):
                decompressor = _load_dictionary(frame[8:], max_record_bytes)
            end = offset + len(frame)
        except (WarcError, zstandard.ZstdError) as error:
            yield offset, WarcError(str(error))
        offset = end or data.find(_FRAME_MAGIC, offset + 1)


def _load_dictionary(dict_data: bytes, max_bytes: int) -> zstandard.ZstdDecompressor:
    if dict_data.startswith(_FRAME_MAGIC):
        dict_data = _decompress_frame(
            zstandard.ZstdDecompressor(), dict_data, max_bytes
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dict_data))


def _find_frame_end(data: bytes, offset: int) -> int:
    """Compute a frame's end offset from its block sizes, without decompressing it."""
    if skippable := _SKIPPABLE.match(data, offset):
        end = skippable.end() + int.from_bytes(skippable[1], "little")
    elif data.startswith(_FRAME_MAGIC, offset):
        frame_header = data[offset : offset + 18]
        end = offset + zstandard.frame_header_size(frame_header)
        is_last_block = False
        while not is_last_block and end <= len(data):
            block_header = int.from_bytes(data[end : end + 3], "little")
            is_last_block = block_header & 1
            is_rle_block = block_header >> 1 & 3 == 1
            end += 3 + (1 if is_rle_block else block_header >> 3)
        end += 4 * zstandard.get_frame_parameters(frame_header).has_checksum
    else:
        raise WarcError("Not a Zstandard frame")
    if end > len(data):
        raise WarcError("The archive ends inside a frame")
    return end


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise WarcError(f"The frame holds more than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _check_digest(fields: Mapping[str, str], field_name: str, data: bytes) -> None:
    algorithm, _, expected = fields.get(field_name, "").upper().partition(":")
    if algorithm == "SHA1":
        is_hex = len(expected) == 40
        if expected != (
            hashlib.sha1(data).hexdigest().upper() if is_hex else sha1_base32(data)
        ):
            raise WarcError(f"Wrong {field_name}")
