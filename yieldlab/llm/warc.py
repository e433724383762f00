"""Write web pages as WARC archives (ISO 28500), and read archives of any size in parallel.

Each record is a separate gzip member. The reader needs no index: a task scans its split for the
gzip magic bytes and accepts a candidate offset as a boundary if it decodes to WARC records. It then
reads every record that starts within the split, even one that ends beyond it.

Tasks open files through PyArrow, so paths must be on a filesystem that both it and Spark can access.
"""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, sha2, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from yieldlab.llm.stores import resolve_uri
from yieldlab.llm.words import encode_utf8
from yieldlab.operators.lookups import join_lookup
from yieldlab.sources.files import Location, escape_glob
from yieldlab.sources.scratch import materialize

# Magic bytes of a deflate-compressed gzip member, and the zlib wbits value for the gzip format.
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
# Maximum size of a stored (verbatim) block, which deflate uses for already compressed payloads.
_MAX_STORED_BLOCK_BYTES = 65_535
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"

_READ_BYTES = 8 * 1024
_BUFFER_BYTES = 4 * 1024 * 1024

_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": _HEADERS_TYPE,
        "http_headers": _HEADERS_TYPE,
        "payload": pa.binary(),
        "payload_sha1": pa.string(),
    }
)


def write_archives(
    pages_df: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Returns each archive's ``file`` and number of ``records``. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as the response
    record and the others as revisit records.

    Null HTML and null URLs are written as empty, and whitespace in URLs is escaped. Null ids sort
    first. Rows that tie for the largest id, such as duplicate rows, are all written as responses.
    Other columns are ignored, and empty input produces an empty directory.
    """
    spark = pages_df.sparkSession
    if Location(spark, path).exists():
        raise FileExistsError(path)
    output_uri = resolve_uri(spark, path)
    fs, fs_path = FileSystem.from_uri(output_uri)
    fs.create_dir(fs_path)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    pages_df = pages_df.select(
        col("page_id").cast("long"),
        encode_utf8(col("url")).alias("url"),
        encode_utf8(col("html")).alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    originals_df = (
        pages_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    refers_to = when(~col("page_id").eqNullSafe(col("original")), col("original"))
    captures_df = join_lookup(pages_df, originals_df, ["content"], "left").select(
        "page_id", "url", "payload", refers_to.alias("refers_to")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        if (first_row := next(rows, None)) is not None:
            file = f"{output_uri}/part-{TaskContext.get().partitionId():06d}.warc.gz"
            num_records = _write_file(
                file,
                (_serialize_record(date, **row) for row in chain([first_row], rows)),
            )
            yield pa.record_batch({"file": [file], "records": [num_records]})

    return materialize(
        captures_df.mapInArrow(write_partition, "file string, records long")
    )


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = 32 * 1024 * 1024
) -> DataFrame:
    """Read all records from the ``*.warc.gz`` files in a directory, in splits of ``split_bytes``.

    Each row has the record's ``file`` and ``offset``, its ``headers`` and ``http_headers`` keyed by
    lowercase name, its ``payload``, and the base32 ``payload_sha1`` of the bytes read. Revisit
    records have an empty payload. A corrupt archive raises an error rather than dropping records.
    """
    files_df = spark.read.load(
        escape_glob(path), "binaryFile", pathGlobFilter="*.warc.gz"
    )
    starts = sequence(lit(0), col("length") - 1, lit(split_bytes))
    splits_df = files_df.where("length > 0").select(
        col("_metadata.file_path").alias("file"),
        "length",
        explode(starts).alias("start"),
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            yield from _read_split(
                **split, stop=min(split["start"] + split_bytes, split["length"])
            )

    num_partitions = max(splits_df.count(), 1)
    return splits_df.repartition(num_partitions).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _serialize_record(
    date: str, page_id: int | None, url: bytes, payload: bytes, refers_to: int | None
) -> bytes:
    digest = _sha1(payload)

    def make_record_id(target_page_id: int | None) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{date}/{target_page_id}/{digest}').urn}>"

    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        payload if refers_to is None else b""
    )
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = make_record_id(refers_to)
        headers["Refers-To-Page-ID"] = refers_to
    return _serialize_headers("WARC/1.1", headers) + block + _BLANK_LINE


def _serialize_headers(start_line: str, headers: dict[str, object]) -> bytes:
    fields = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    return "\r\n".join([start_line, *fields]).encode() + _BLANK_LINE


def _write_file(uri: str, records: Iterator[bytes]) -> int:
    """Write the records to an archive and return the record count.

    Each task attempt writes its own temporary file; the first to finish is renamed to ``uri``.
    """
    fs, path = FileSystem.from_uri(uri)
    temp_path, count = f"{path}.{uuid4().hex}.open", 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        for count, record in enumerate(records, 1):
            file.write(zlib.compress(record, wbits=_GZIP_WBITS))
    if fs.get_file_info(path).is_file:
        fs.delete_file(temp_path)
    else:
        fs.move(temp_path, path)
    return count


def _read_split(
    file: str, length: int, start: int, stop: int
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(file)
    rows, buffered_bytes = [], 0
    with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as source:
        for member in _ArchiveReader(file, source, length).members(start, stop):
            http_headers, payload = {}, member.block
            if member.headers.get("content-type", "").startswith("application/http"):
                http_headers, payload = _parse_message(member.block)
            values = (
                file,
                member.start,
                member.headers,
                http_headers,
                payload,
                _sha1(payload),
            )
            rows.append(dict(zip(_RECORD_SCHEMA.names, values)))
            buffered_bytes += len(member.block) + member.end - member.start
            if buffered_bytes >= _BUFFER_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC or HTTP message into its headers and body, skipping the start line."""
    head, _, body = message.partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split("\r\n")[1:]
    fields = (line.partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in fields}, body


@dataclass(frozen=True)
class _GzipMember:
    start: int
    end: int
    headers: dict[str, str]
    block: bytes


@dataclass(frozen=True)
class _ArchiveReader:
    name: str
    file: BinaryIO
    length: int

    def members(self, start: int, stop: int) -> Iterator[_GzipMember]:
        """Yield the gzip members that start in the byte range ``[start, stop)``."""
        boundaries = filter(self._is_boundary, self._magic_offsets(start, stop))
        offset = next(boundaries, None) if start else 0
        if offset is None:
            return
        while offset < stop and (member := self._member_at(offset)):
            yield member
            offset = member.end
        # The next task would silently skip a boundary that fails this check, so raise here.
        if not self._is_boundary(offset):
            raise ValueError(f"{self.name} is damaged at or soon after byte {offset}")

    def _magic_offsets(self, start: int, stop: int) -> Iterator[int]:
        for chunk_start in range(start, stop, _READ_BYTES):
            self.file.seek(chunk_start)
            chunk = self.file.read(
                min(_READ_BYTES, stop - chunk_start) + len(_GZIP_MAGIC) - 1
            )
            yield from (
                chunk_start + match.start() for match in re.finditer(_GZIP_MAGIC, chunk)
            )

    def _is_boundary(self, start: int) -> bool:
        """Check that valid records run from ``start`` to EOF or beyond the size of a stored block.

        This rules out false positives from an archive embedded in a payload.
        """
        offset = start
        while offset < self.length and offset - start <= _MAX_STORED_BLOCK_BYTES:
            if not (member := self._member_at(offset)):
                return False
            offset = member.end
        return True

    def _member_at(self, start: int) -> _GzipMember | None:
        """Return the member at ``start`` if its checksum is valid and it is exactly one record."""
        self.file.seek(start)
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        try:
            while not decompressor.eof and (chunk := self.file.read(_READ_BYTES)):
                content += decompressor.decompress(chunk)
                if not b"WARC/".startswith(content[:5]):
                    return None
        except zlib.error:
            return None
        headers, body = _parse_message(bytes(content))
        block = body.removesuffix(_BLANK_LINE)
        content_length = headers.get("content-length", "")
        if not (
            decompressor.eof
            and content_length.isdecimal()
            and int(content_length) == len(block)
        ):
            return None
        return _GzipMember(
            start, self.file.tell() - len(decompressor.unused_data), headers, block
        )
