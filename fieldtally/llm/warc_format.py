"""WARC 1.1 records in Zstandard archives, per the IIPC's "Zstandard Compression for WARC Files".

An archive may begin with a skippable frame that holds an optionally compressed dictionary. Every
other frame holds exactly one record, which allows random access by offset.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

_FRAME_MAGIC = 0xFD2FB528
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_RLE_BLOCK_TYPE = 1
_MAX_DICTIONARY_BYTES = 2**23

_VERSIONS = (b"WARC/1.0", b"WARC/1.1")
_MANDATORY_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_HEADER_LINE = re.compile(r"([!#$%&'*+.^_`|~\w-]+):[ \t]*([^\r\n]*)", re.ASCII)
_BASE32_SHA1 = re.compile("[a-z2-7]{32}")
_BLANK_LINE = b"\r\n\r\n"


class WarcError(ValueError):
    """Raised when an archive or a record is malformed."""


class Record(NamedTuple):
    """A record's headers, keyed by lowercase name, and its content block."""

    headers: dict[str, str]
    block: bytes

    @property
    def http_head(self) -> bytes:
        """The status line and headers of an HTTP message, including the trailing blank line."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return b""
        end = self.block.find(_BLANK_LINE)
        return self.block if end < 0 else self.block[: end + len(_BLANK_LINE)]

    @property
    def payload(self) -> bytes:
        return self.block[len(self.http_head) :]

    def stated_sha1(self, header: str = "warc-payload-digest") -> str | None:
        """Return a digest header's value as hex, if it is a Base32 or Base16 SHA-1."""
        algorithm, _, value = self.headers.get(header, "").lower().partition(":")
        if algorithm != "sha1":
            return None
        return (
            base64.b32decode(value.upper()).hex()
            if _BASE32_SHA1.fullmatch(value)
            else value
        )


def format_sha1_digest(data: bytes) -> str:
    """Return the SHA-1 of ``data`` in the conventional ``sha1:<base32>`` header format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding ``Content-Length`` and omitting headers set to ``None``."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(data: bytes) -> Record:
    """Parse a record and validate its version, headers, length and SHA-1 digests."""
    raw_header, blank_line, body = data.partition(_BLANK_LINE)
    version, _, fields = raw_header.partition(b"\r\n")
    if version not in _VERSIONS or not blank_line:
        raise WarcError("the frame does not begin with a WARC header")
    headers = {}
    for line in re.sub(r"\r\n[ \t]+", " ", fields.decode(errors="replace")).split(
        "\r\n"
    ):
        if not (field := _HEADER_LINE.fullmatch(line)):
            raise WarcError(f"malformed header line {line[:80]!r}")
        headers[field[1].lower()] = field[2].rstrip()
    if missing := [name for name in _MANDATORY_HEADERS if not headers.get(name)]:
        raise WarcError(f"missing header {', '.join(missing)}")
    declared_length = headers["content-length"]
    actual_length = len(body) - len(_BLANK_LINE)
    if not re.fullmatch(f"0*{actual_length}", declared_length) or not body.endswith(
        _BLANK_LINE
    ):
        raise WarcError(
            f"content-length {declared_length[:20]} is not where the record ends"
        )

    record = Record(headers, body[:actual_length])
    _check_digest(record, "warc-block-digest", record.block)
    if headers["warc-type"] != "revisit" and "warc-truncated" not in headers:
        _check_digest(record, "warc-payload-digest", record.payload)
    return record


class ArchiveWriter:
    """Writes a trained dictionary, given enough sample records, then one frame per record."""

    def __init__(
        self, file: BinaryIO, samples: Sequence[bytes], dictionary_bytes: int = 2**15
    ):
        self._file = file
        try:
            dictionary = zstandard.train_dictionary(
                dictionary_bytes, list(samples), k=256, d=8
            )
        except zstandard.ZstdError:
            dictionary = None
        else:
            compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
                dictionary.as_bytes()
            )
            file.write(
                struct.pack("<II", _DICTIONARY_FRAME_MAGIC, len(compressed))
                + compressed
            )
        self._compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, write_checksum=True
        )

    def write(self, record: bytes) -> None:
        self._file.write(self._compressor.compress(record))


def read_archive(
    file: BinaryIO, max_record_bytes: int
) -> Iterator[tuple[int, Record | WarcError]]:
    """Yield each frame's offset with its record, or with an error if it is corrupt.

    Reading continues after a corrupt record. If the next frame cannot be located, a final error is
    yielded and reading stops.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic_bytes := file.read(4):
            magic = int.from_bytes(magic_bytes, "little")
            if magic == _FRAME_MAGIC:
                frame = _read_frame(file, magic_bytes, max_record_bytes)
                try:
                    yield offset, parse_record(
                        _decompress_frame(decompressor, frame, max_record_bytes)
                    )
                except WarcError as error:
                    yield offset, error
                offset += len(frame)
            elif magic in _SKIPPABLE_MAGICS:
                size = int.from_bytes(_read_exactly(file, 4), "little")
                if size > max(max_record_bytes, _MAX_DICTIONARY_BYTES):
                    raise WarcError(f"a skippable frame claims {size} bytes")
                content = _read_exactly(file, size)
                if magic == _DICTIONARY_FRAME_MAGIC and offset == 0:
                    decompressor = _create_decompressor(content)
                offset += 8 + size
            else:
                raise WarcError("not a Zstandard frame")
    except (WarcError, zstandard.ZstdError) as error:
        yield offset, WarcError(f"the rest of the archive is unreadable: {error}")


def _create_decompressor(content: bytes) -> zstandard.ZstdDecompressor:
    if int.from_bytes(content[:4], "little") == _FRAME_MAGIC:
        content = _decompress_frame(
            zstandard.ZstdDecompressor(), content, _MAX_DICTIONARY_BYTES
        )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_FULLDICT)
    return zstandard.ZstdDecompressor(dict_data=dictionary)


def _read_frame(file: BinaryIO, magic: bytes, max_bytes: int) -> bytes:
    """Read a frame by following its block headers, which works even if its content is corrupt."""
    frame = bytearray(magic + _read_exactly(file, 1))
    has_checksum = frame[4] & 0b100
    frame += _read_exactly(file, zstandard.frame_header_size(bytes(frame)) - len(frame))
    is_last = False
    while not is_last:
        frame += _read_exactly(file, 3)
        header = int.from_bytes(frame[-3:], "little")
        is_last = header & 1
        block_type = header >> 1 & 0b11
        block_size = header >> 3
        frame += _read_exactly(file, 1 if block_type == _RLE_BLOCK_TYPE else block_size)
        if len(frame) > 2 * max_bytes:
            raise WarcError(
                f"a frame is longer than any record of {max_bytes} bytes needs"
            )
    return bytes(frame + _read_exactly(file, 4 if has_checksum else 0))


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    try:
        if zstandard.frame_content_size(frame) > max_bytes:
            raise WarcError(f"the record is larger than {max_bytes} bytes")
        return decompressor.decompress(frame, max_output_size=max_bytes)
    except zstandard.ZstdError as error:
        raise WarcError(f"the frame is damaged: {error}") from error


def _read_exactly(file: BinaryIO, size: int) -> bytes:
    if len(data := file.read(size)) < size:
        raise WarcError("it is cut off")
    return data


def _check_digest(record: Record, header: str, data: bytes) -> None:
    declared_digest = record.stated_sha1(header)
    if (
        declared_digest is not None
        and declared_digest != hashlib.sha1(data).hexdigest()
    ):
        raise WarcError(f"{header} does not match")
