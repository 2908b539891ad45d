"""Write web pages to WARC archives with payload deduplication, and read archives into a DataFrame.

Tasks stream the archives directly, so the folder must be accessible to both Spark and Arrow: a shared
mount, HDFS or an object store. Each task attempt writes uniquely named files, and Spark commits the
manifest that lists them. Orphaned files from a lost executor are therefore never read.
"""

import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from io import BufferedReader
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.llm import columns, ragged, warc_records
from tillbook.llm.frames import frugal, checkpoint_to_storage
from tillbook.operators.joins import lookup_join
from tillbook.sources.files import Folder

MANIFEST = "manifest"
PAGE_ID_HEADER = "page-id"

# Values defined by the WARC and HTTP standards.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLOCK_TYPE = "application/http;msgtype=response"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)
_RECORDS_PER_BATCH = 2000


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 256 << 20,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) into `folder`, which must have no manifest yet.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the row with the largest `page_id` is
    written as a response and the rest as revisits of it. Tied rows are all responses, and null ids sort lowest.
    A null `html` becomes an empty payload and a null `url` becomes `about:blank`. Other columns are ignored.
    Output rolls over to a new file after `file_bytes`.
    """
    payload = columns.null_to_empty("html").cast("binary")
    captures = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    originals = (
        captures.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original_id"), count("*").alias("count"))
        .where("count > 1")
    )
    records = lookup_join(
        captures,
        checkpoint_to_storage(originals),
        ["content"],
        "left",
        spread_by="page_id",
    ).selectExpr(
        "page_id",
        "url",
        "payload",
        "if(page_id <=> original_id, NULL, original_id) AS original_id",
    )
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_files,
        folder=Folder(pages.sparkSession, folder).uri,
        file_bytes=file_bytes,
        date=date,
    )
    with frugal(pages.sparkSession):
        records.mapInArrow(
            write_partition, "name string, n_records long, n_bytes long"
        ).write.parquet(f"{folder}/{MANIFEST}")


def read_warc(spark: SparkSession, folder: str, strict: bool = True) -> DataFrame:
    """Read one row per record from the archives in the manifest, or all `*.warc.gz` under `folder` if there is none.

    The columns are `path`, `offset` (of the gzip member), `headers`, `payload` (without HTTP headers),
    `problem`, and the headers `record_type`, `record_id`, `url` and `refers_to`. Framing and digests are
    verified. A corrupt record fails the job if `strict`, and is otherwise returned with `problem` set.
    """
    archive_dir = Folder(spark, folder)
    if archive_dir.has(MANIFEST):
        manifest = spark.read.parquet(f"{folder}/{MANIFEST}")
        paths = manifest.select(
            concat(lit(f"{archive_dir.uri}/"), "name").alias("path")
        )
    else:
        files = spark.read.load(
            folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
        )
        paths = files.select("path")
    records = paths.repartition(max(paths.count(), 1)).mapInArrow(
        partial(_read_files, strict=strict), from_arrow_schema(_RECORD_SCHEMA)
    )
    header_by_column = {
        "record_type": "type",
        "record_id": "record-id",
        "url": "target-uri",
        "refers_to": "refers-to",
    }
    return records.withColumns(
        {
            name: col("headers")[f"warc-{header}"]
            for name, header in header_by_column.items()
        }
    )


def with_originals(records: DataFrame, *column_names: str) -> DataFrame:
    """Add an `original` struct holding, for each revisit, the given columns of the response it refers to."""
    responses = (
        records.where("record_type = 'response'")
        .select(
            col("record_id").alias("refers_to"), struct(*column_names).alias("original")
        )
        .dropDuplicates(["refers_to"])
    )
    referring_records = records.where(isnotnull("refers_to"))
    revisits = lookup_join(
        referring_records, responses, ["refers_to"], "left", spread_by="record_id"
    )
    return records.where(isnull("refers_to")).unionByName(
        revisits, allowMissingColumns=True
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, file_bytes: int, date: str
) -> Iterator[pa.RecordBatch]:
    file_system, root = _resolve_uri(folder)
    members = (
        _encode_gzip_member(date=date, **row)
        for batch in ragged.slice_batches(batches, "payload")
        for row in batch.to_pylist()
    )
    for first_member in members:
        file_name = f"part-{uuid4().hex}.warc.gz"
        n_records = 0
        n_bytes = 0
        file_system.create_dir(root)
        with file_system.open_output_stream(
            f"{root}/{file_name}", compression=None, buffer_size=1 << 20
        ) as stream:
            for member in chain([first_member], members):
                n_records, n_bytes = n_records + 1, n_bytes + stream.write(member)
                if n_bytes >= file_bytes:
                    break
        yield pa.record_batch(
            {"name": [file_name], "n_records": [n_records], "n_bytes": [n_bytes]}
        )


def _encode_gzip_member(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    date: str,
) -> bytes:
    digest = warc_records.format_sha1_digest(hashlib.sha1(payload).digest())

    def build_record_id(target_page_id: int | None) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{digest}/{target_page_id}').urn}>"

    is_revisit = original_id is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": build_record_id(original_id) if is_revisit else None,
        "WARC-Payload-Digest": digest,
        PAGE_ID_HEADER: page_id,
        "Content-Type": _BLOCK_TYPE,
    }
    return warc_records.encode(
        headers, _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload)
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], strict: bool
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        file_system, fs_path = _resolve_uri(path)
        with file_system.open_input_file(fs_path) as file, BufferedReader(
            file, 4 << 20
        ) as stream:
            for record in warc_records.read(stream):
                if strict and record.problem:
                    raise ValueError(
                        f"{path} at byte {record.offset}: {record.problem}"
                    )
                rows.append({"path": path, **record._asdict()})
                n_bytes += len(record.payload or b"")
                if n_bytes >= ragged.SLICE_BYTES or len(rows) >= _RECORDS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))
