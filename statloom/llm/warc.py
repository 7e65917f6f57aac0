"""Parse and serialize WARC (ISO 28500) records, and write WARC archives with Spark."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from statloom.llm.execution import store
from statloom.llm.files import create_output_folder, written

WARC_VERSION = b"WARC/1.1"
MAX_LINE_BYTES = 1 << 20
GZIP_LEVEL, GZIP_FORMAT = 1, 31
READ_BYTES = 1 << 15
HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")

Headers = list[tuple[str, str]]


class Record(NamedTuple):
    """A WARC record's ordered headers and content block. ``defect`` gives the reason for an incomplete read."""

    headers: Headers
    block: bytes
    defect: str | None = None


def headers_to_dict(headers: Headers) -> dict[str, str]:
    """Map each lowercased header name to its first value."""
    return {name.lower(): value for name, value in reversed(headers)}


def parse_headers(raw_headers: bytes) -> Headers:
    """Parse ``Name: value`` lines, unfolding indented continuation lines and ignoring any others."""
    text = raw_headers.decode(errors="replace")
    unfolded = (
        HEADER_FOLD_PATTERN.sub(" ", text) if "\n " in text or "\n\t" in text else text
    )
    fields = [line.partition(":") for line in unfolded.split("\n")]
    return [(name.strip(), value.strip()) for name, colon, value in fields if colon]


def digest(data: bytes, algorithm: str = "sha1") -> str:
    """Return the digest of ``data`` in the conventional WARC format, ``algorithm:base32``."""
    return f"{algorithm}:{base64.b32encode(hashlib.new(algorithm, data).digest()).decode()}"


def verify_digest(labelled_digest: str | None, data: bytes) -> bool | None:
    """Check ``data`` against a base32 or hex digest. Return None if the digest is missing or unsupported."""
    algorithm, _, expected = (labelled_digest or "").upper().partition(":")
    if algorithm not in ("MD5", "SHA1", "SHA256", "SHA512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    return expected == actual.hex().upper() or expected.rstrip("=") == base64.b32encode(
        actual
    ).decode().rstrip("=")


def record_id(*key_parts: object) -> str:
    """Derive a deterministic record id from ``key_parts``, so that a retried task writes identical records."""
    sha1 = hashlib.sha1(repr(key_parts).encode()).hexdigest()
    return f"<urn:uuid:{sha1[:8]}-{sha1[8:12]}-5{sha1[13:16]}-8{sha1[17:20]}-{sha1[20:32]}>"


def serialize_record(headers: list[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a record as its own gzip member so readers can seek to it. Headers without a value are omitted."""
    lines = [
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in headers
        if value
    ]
    header_bytes = "\r\n".join(
        ["", *lines, f"Content-Length: {len(block)}", "", ""]
    ).encode()
    return zlib.compress(
        b"".join([WARC_VERSION, header_bytes, block, b"\r\n\r\n"]),
        GZIP_LEVEL,
        GZIP_FORMAT,
    )


def read_records(source: io.BufferedReader) -> Iterator[Record]:
    """Stream records from an uncompressed or gzipped archive.

    Bytes between records are skipped. A record without a valid length is flagged ``malformed`` and reading
    resumes at the next one. An unexpected EOF or a decompression error yields a final ``truncated`` record.
    """
    stream = (
        io.BufferedReader(_GzipMemberReader(source), READ_BYTES)
        if source.peek(2)[:2] == b"\x1f\x8b"
        else source
    )
    headers: Headers = []
    try:
        while line := stream.readline(MAX_LINE_BYTES):
            if not line.startswith(b"WARC/"):
                continue
            header_lines = []
            while (line := stream.readline(MAX_LINE_BYTES)).rstrip(b"\r\n"):
                header_lines.append(line)
            headers = parse_headers(b"".join(header_lines))
            content_length = headers_to_dict(headers).get("content-length", "")
            if content_length.isdecimal() and len(content_length) < 19:
                block = _read_up_to(stream, int(content_length))
                yield Record(
                    headers,
                    block,
                    None if len(block) == int(content_length) else "truncated",
                )
            else:
                yield Record(headers, b"", "malformed")
            headers = []
    except (EOFError, zlib.error):
        yield Record(headers, b"", "truncated")


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write rows of ``headers`` (a map) and ``block`` to a new folder, one gzipped archive per partition.

    Adds the content length and block digest headers. A null map or block is treated as empty. Returns
    ``file, n_records``.
    """
    root = create_output_folder(records.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            file_name = f"archive-{TaskContext.get().partitionId():06d}.warc.gz"
            n_records = 0
            with written(f"{root}/{file_name}") as sink:
                for batch in chain([first_batch], batches):
                    for headers, block in zip(
                        batch["headers"].to_pylist(), batch["block"].to_pylist()
                    ):
                        sink.write(
                            serialize_record(
                                [
                                    *(headers or []),
                                    ("WARC-Block-Digest", digest(block)),
                                ],
                                block,
                            )
                        )
                    n_records += len(batch)
            yield pa.record_batch({"file": [file_name], "n_records": [n_records]})

    normalised_df = records.selectExpr(
        "headers", "coalesce(binary(block), X'') AS block"
    )
    return store(
        normalised_df.mapInArrow(write_partition, "file string, n_records long")
    )


class _GzipMemberReader(io.RawIOBase):
    """Multi-member gzip reader. Reads stop at member boundaries, so corruption never affects earlier records."""

    def __init__(self, source: io.BufferedReader):
        self.source = source
        self.inflater = None
        self.pending = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (
            compressed := self.pending or self.source.read(READ_BYTES)
        ) or self.inflater:
            inflater = self.inflater or zlib.decompressobj(GZIP_FORMAT)
            data = inflater.decompress(compressed, len(buffer))
            self.inflater = None if inflater.eof else inflater
            self.pending = (
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
            if data:
                buffer[: len(data)] = data
                return len(data)
            if self.inflater and not compressed:
                raise EOFError
        return 0


def _read_up_to(stream: io.BufferedIOBase, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot allocate more than the file contains."""
    chunks = []
    while length and (chunk := stream.read(min(length, MAX_LINE_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
