"""Read and write WARC archives (ISO 28500) on the executors, with one gzip member per record.

Folders are accessed through PyArrow filesystems and must be on storage shared by all executors.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from io import BufferedReader
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.llm.corpus import stored

_INDEX_SCHEMA = (
    "file string, ordinal long, offset long, length long, sha256 string, url string"
)
_READ_BYTES = 2**16
_BATCH_BYTES = 2**23
_GZIP_WBITS = 31
_GZIP_MAGIC = b"\x1f\x8b\x08"


def locate(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style folder URI to a PyArrow filesystem and path."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def _build_gzip_member(page: dict, captured_at: str) -> bytes:
    payload = (page["html"] or "").encode()
    url = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    digest = hashlib.sha256(payload).hexdigest()
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{url} {page['page_id']} {digest}")
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Date": captured_at,
        "WARC-Target-URI": url,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    lines = "".join(f"{field}: {value}\r\n" for field, value in headers.items())
    return gzip.compress(
        f"WARC/1.1\r\n{lines}\r\n".encode() + payload + b"\r\n\r\n", 3, mtime=0
    )


def write_warc(
    pages: DataFrame, folder: str, captured_at: str, file_bytes: int = 2**28
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` rows to WARC files of about ``file_bytes`` each.

    Returns an index with each record's ``file``, ``ordinal``, ``offset``, ``length`` and
    ``sha256``. Each file is written to a temporary path and moved to a content-derived name only
    when complete, so task retries are safe.

    Null HTML becomes an empty record, a null or empty URL becomes ``about:blank``, and spaces and
    control characters in URLs are percent-encoded. IDs may be null, and duplicate rows are all
    written. A large page can push its file past the target size. Other columns are ignored, and
    empty input produces no files.
    """
    schema = StructType.fromDDL(f"{_INDEX_SCHEMA}, page_id long")
    arrow_schema = to_arrow_schema(schema)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = locate(folder)
        page_iter = (
            page.as_py() for batch in batches for page in batch.to_struct_array()
        )
        for file_number, first_page in enumerate(page_iter):
            filesystem.create_dir(root)
            temp_path, entries = f"{root}/.draft-{uuid.uuid4().hex}", []
            with filesystem.open_output_stream(temp_path, compression=None) as file:
                for ordinal, page in enumerate(chain([first_page], page_iter)):
                    member = _build_gzip_member(page, captured_at)
                    location = {
                        "ordinal": ordinal,
                        "offset": file.tell(),
                        "length": len(member),
                    }
                    digest = {
                        "html": None,
                        "sha256": hashlib.sha256(member).hexdigest(),
                    }
                    entries.append(page | location | digest)
                    file.write(member)
                    if file.tell() >= file_bytes:
                        break
            content_hash = hashlib.sha256(
                "".join(entry["sha256"] for entry in entries).encode()
            )
            partition_id = TaskContext.get().partitionId()
            name = f"{partition_id:05d}-{file_number:04d}-{content_hash.hexdigest()[:16]}.warc.gz"
            filesystem.move(temp_path, f"{root}/{name}")
            yield pa.RecordBatch.from_pylist(
                [e | {"file": name} for e in entries], arrow_schema
            )

    selected = pages.select(F.col("page_id").cast("long"), "url", "html")
    return stored(selected.mapInArrow(write_partition, schema), "warc-index")


def _read_record_at(file: BufferedReader, offset: int) -> dict:
    inflater = zlib.decompressobj(_GZIP_WBITS)
    digest = hashlib.sha256()
    parts = []
    length = 0
    file.seek(offset)
    while not inflater.eof:
        if not (chunk := file.read(_READ_BYTES)):
            raise ValueError("The record is cut off")
        parts.append(inflater.decompress(chunk))
        consumed = len(chunk) - len(inflater.unused_data)
        digest.update(chunk[:consumed])
        length += consumed
    raw_headers, _, block = b"".join(parts).partition(b"\r\n\r\n")
    fields = (
        line.decode(errors="replace").partition(":")
        for line in raw_headers.split(b"\r\n")
    )
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    if not raw_headers.startswith(b"WARC/") or "content-length" not in headers:
        raise ValueError("The record lacks its WARC headers")
    return {
        "length": length,
        "sha256": digest.hexdigest(),
        "url": headers.get("warc-target-uri"),
        "payload": block[: int(headers["content-length"])],
    }


def _find_next_gzip_member(file: BufferedReader, offset: int, file_size: int) -> int:
    """Return the next possible gzip member start after ``offset``, or ``file_size`` if none."""
    for start in range(offset + 1, file_size, _READ_BYTES):
        file.seek(start)
        if (
            position := file.read(_READ_BYTES + len(_GZIP_MAGIC)).find(_GZIP_MAGIC)
        ) >= 0:
            return start + position
    return file_size


def _iter_records(file: BufferedReader, file_size: int) -> Iterator[dict]:
    """Yield the valid records, plus one entry for each contiguous range of corrupt bytes."""
    offset, corrupt_range = 0, None
    while offset < file_size:
        try:
            record = _read_record_at(file, offset)
        except (ValueError, zlib.error) as error:
            corrupt_range = corrupt_range or {"offset": offset, "damage": str(error)}
            offset = _find_next_gzip_member(file, offset, file_size)
            corrupt_range["length"] = offset - corrupt_range["offset"]
        else:
            yield from filter(None, [corrupt_range, record | {"offset": offset}])
            offset, corrupt_range = offset + record["length"], None
    yield from filter(None, [corrupt_range])


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """List each ``file`` name in a folder, skipping empty files and those that Spark hides."""
    listing = spark.read.load(folder, format="binaryFile", pathGlobFilter=pattern)
    return listing.select(F.substring_index("path", "/", -1).alias("file"))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index columns and ``payload`` of every record in a folder's ``.warc.gz`` files.

    Files are streamed, so they can be any size. Data that is truncated, corrupt or missing WARC
    headers produces one row covering the bytes up to the next valid record, with a null payload
    and the error in ``damage``. Other files are ignored, and an empty file or folder gives no rows.
    """
    schema = StructType.fromDDL(f"{_INDEX_SCHEMA}, payload binary, damage string")
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (filesystem, root), rows, buffered_bytes = locate(folder), [], 0
        for name in chain.from_iterable(batch[0].to_pylist() for batch in batches):
            with BufferedReader(
                filesystem.open_input_file(f"{root}/{name}"), _BATCH_BYTES
            ) as file:
                for ordinal, record in enumerate(_iter_records(file, file.raw.size())):
                    rows.append(record | {"file": name, "ordinal": ordinal})
                    buffered_bytes += record["length"] + len(record.get("payload", b""))
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return list_files(spark, folder, "*.warc.gz").mapInArrow(read_partition, schema)
