"""Generate metadata (WAT) and plain-text (WET) archives from the response records in WARC files."""

import hashlib
import json
import re
from collections.abc import Iterator
from itertools import batched
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statloom.llm.execution import get_shuffle_partitions
from statloom.llm.files import create_output_folder, open_input_file, written
from statloom.llm.responses import parse_response, read_content
from statloom.llm.warc import (
    Record,
    headers_to_dict,
    digest,
    verify_digest,
    read_records,
    record_id,
    serialize_record,
)

INDEX_SCHEMA = """
    archive string, record_id string, url string, date string, status int, defect string,
    payload_digest string, block_digest_holds boolean, title string, n_links long, text_chars long,
    metadata_id string, metadata_digest string, metadata_file string, metadata_offset long, metadata_length long,
    conversion_id string, conversion_digest string, conversion_file string, conversion_offset long,
    conversion_length long
"""
CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}
SUFFIXES = {"metadata": "wat", "conversion": "wet"}
UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def build_derivatives(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write a WAT and a WET archive to a new folder for every ``*.warc`` or ``*.warc.gz`` in ``input_path``.

    Each response produces a JSON ``metadata`` record with all its WARC and HTTP headers, digests,
    title and links. A response with text content, even if empty, also produces a ``conversion``
    record. Both reference the response's ID and each other. Other record types are skipped.

    Returns the index, which is written alongside the archives. It has one row per response, including
    duplicates, with the IDs, digests and locations of the derived records. Missing headers become
    nulls. A record that cannot be fully read is indexed with its ``defect`` and has no derived
    records. Archives are streamed, so a task keeps one record in memory at a time.
    """
    output_uri = create_output_folder(spark, output_path)
    schema = StructType.fromDDL(INDEX_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        for rows in batched(
            (row for path in paths for row in _derive_archive(path, output_uri)), 2048
        ):
            yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    files = spark.read.load(
        input_path,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    paths = files.select("path").repartitionByRange(
        get_shuffle_partitions(spark), "path"
    )
    paths.mapInArrow(process_partition, schema).write.parquet(
        f"{output_path}/index", compression="zstd"
    )
    return spark.read.schema(schema).parquet(f"{output_path}/index")


class _DerivativeWriter:
    """Writer for one type of derived record. The archive starts with a ``warcinfo`` record identifying its source."""

    def __init__(self, kind: str, name: str, sink: BinaryIO, source: str):
        self.kind = kind
        self.name = name
        self.sink = sink
        self.source = source
        self.size = 0

    def add(
        self,
        derived_id: str,
        block: bytes,
        source_headers: dict[str, str],
        concurrent_id: str | None,
    ) -> dict:
        """Append a record and return its index columns."""
        date = source_headers.get("warc-date", UNKNOWN_DATE)
        block_digest = digest(block)
        if not self.size:
            self._introduce(date)
        headers = [
            ("WARC-Type", self.kind),
            ("WARC-Record-ID", derived_id),
            ("WARC-Date", date),
            ("WARC-Target-URI", source_headers.get("warc-target-uri")),
            ("WARC-Refers-To", source_headers.get("warc-record-id")),
            ("WARC-Concurrent-To", concurrent_id),
            ("WARC-Block-Digest", block_digest),
            ("Content-Type", CONTENT_TYPES[self.kind]),
        ]
        length = self.sink.write(serialize_record(headers, block))
        entry = {
            "id": derived_id,
            "digest": block_digest,
            "file": self.name,
            "offset": self.size,
            "length": length,
        }
        self.size += length
        return {f"{self.kind}_{column}": value for column, value in entry.items()}

    def _introduce(self, date: str) -> None:
        headers = [
            ("WARC-Type", "warcinfo"),
            ("WARC-Record-ID", record_id("warcinfo", self.name)),
            ("WARC-Date", date),
            ("WARC-Filename", self.name),
            ("Content-Type", "application/warc-fields"),
        ]
        self.size = self.sink.write(
            serialize_record(
                headers, f"software: statloom\r\nsource: {self.source}\r\n".encode()
            )
        )


def _derive_archive(path: str, output_uri: str) -> Iterator[dict]:
    archive = path.rpartition("/")[2]
    # Include a hash of the path because archives in different folders may have the same name.
    stem = re.sub("[^A-Za-z0-9_.-]", "_", archive.rpartition(".warc")[0])
    path_hash = hashlib.sha1(path.encode()).hexdigest()
    filenames = {
        kind: f"{stem}-{path_hash[:12]}.warc.{suffix}.gz"
        for kind, suffix in SUFFIXES.items()
    }
    with (
        open_input_file(quote(path, safe=":/@")) as source,
        written(f"{output_uri}/{filenames['metadata']}") as metadata_sink,
        written(f"{output_uri}/{filenames['conversion']}") as conversion_sink,
    ):
        wat_writer = _DerivativeWriter(
            "metadata", filenames["metadata"], metadata_sink, archive
        )
        wet_writer = _DerivativeWriter(
            "conversion", filenames["conversion"], conversion_sink, archive
        )
        for record in read_records(source):
            source_headers = headers_to_dict(record.headers)
            row = {
                "archive": archive,
                "record_id": source_headers.get("warc-record-id"),
                "url": source_headers.get("warc-target-uri"),
                "date": source_headers.get("warc-date"),
                "defect": record.defect,
            }
            if record.defect:
                yield row
            elif source_headers.get("warc-type", "").lower() == "response":
                yield row | _derive_response(
                    record, source_headers, wat_writer, wet_writer
                )


def _derive_response(
    record: Record,
    source_headers: dict[str, str],
    wat_writer: _DerivativeWriter,
    wet_writer: _DerivativeWriter,
) -> dict:
    response = parse_response(record.block)
    content = read_content(response)
    common_fields = {
        "status": response.status,
        "payload_digest": source_headers.get("warc-payload-digest")
        or digest(response.payload),
        "block_digest_holds": verify_digest(
            source_headers.get("warc-block-digest"), record.block
        ),
        "title": content and content.title,
    }
    id_parts = (
        source_headers.get("warc-record-id"),
        source_headers.get("warc-target-uri"),
        common_fields["payload_digest"],
    )
    metadata_id = record_id("metadata", *id_parts)
    conversion_id = content and record_id("conversion", *id_parts)
    envelope = {
        "archive": wat_writer.source,
        "warc_headers": record.headers,
        "http_headers": response.headers,
    }
    envelope |= common_fields | {
        "payload_length": len(response.payload),
        "links": content.links if content else (),
    }
    row = common_fields | wat_writer.add(
        metadata_id, json.dumps(envelope).encode(), source_headers, conversion_id
    )
    if content:
        row |= wet_writer.add(
            conversion_id,
            content.text.encode(errors="replace"),
            source_headers,
            metadata_id,
        )
        row |= {"n_links": len(content.links), "text_chars": len(content.text)}
    return row
