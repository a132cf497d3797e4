"""Write web pages to WARC archives and read archives into a DataFrame of records.

Tasks stream the files through PyArrow, so an archive can be much larger than executor memory.
"""

from collections.abc import Iterator
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallystar.llm.staging import write_staging_table
from tallystar.llm.texts import BLOCK_BYTES
from tallystar.llm.warc_format import (
    Record,
    encode_record,
    labelled_digest,
    read_records,
)
from tallystar.operators.skew import salted_join, get_shuffle_partitions
from tallystar.sources.filesystem import FileSystem

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS_PER_BATCH = 4096
_RECORDS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "refers_to_record": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    captured_at: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to a new directory; return archive paths.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest
    id becomes the response record and the others become revisit records. Non-null ids are stored in
    the `Page-ID` field. Null html is written as an empty payload, and a null or empty url as
    `about:blank`. Duplicate rows produce duplicate records, and empty input produces no archives.
    Other columns are ignored.

    Each task writes to a temporary file and renames it on completion, so retries are idempotent.
    """
    hadoop_fs = FileSystem(pages.sparkSession, output_dir)
    if hadoop_fs.exists(output_dir):
        raise FileExistsError(f"{output_dir} exists already")
    output_dir = hadoop_fs.qualified(output_dir)
    pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    originals = (
        pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original_id"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .drop("copies")
    )
    arrow_fs, path = _resolve_filesystem(output_dir)
    arrow_fs.create_dir(path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_encode_page_record(page, captured_at) for page in _rows(batches))
        if (first_record := next(records, None)) is None:
            return
        arrow_fs, path = _resolve_filesystem(output_dir)
        name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
        tmp_name = f"_{uuid4().hex}"
        with arrow_fs.open_output_stream(
            f"{path}/{tmp_name}", buffer_size=1 << 20
        ) as archive:
            archive.write(first_record)
            archive.writelines(records)
        arrow_fs.move(f"{path}/{tmp_name}", f"{path}/{name}")
        yield pa.record_batch({"archive": [f"{output_dir}/{name}"]})

    pages_with_original = salted_join(pages, originals, "digest", "page_id", "left")
    return write_staging_table(
        pages_with_original.mapInArrow(write_partition, "archive string")
    )


def read_archives(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the `.warc.gz` files at `path` as one row per record, validating framing and digests.

    Each row has `archive`, `offset`, `record_id`, `record_type`, `url`, `refers_to_record`, all
    `fields` keyed by lowercase name, and the `payload` without HTTP headers (null for revisits).
    A corrupt record raises an error if `strict`; otherwise it is returned with `problem` set.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            yield from _read_archive(row["path"], strict)

    archive_paths = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.gz"
    ).select("path")
    return archive_paths.repartition(get_shuffle_partitions(archive_paths)).mapInArrow(
        read_partition, from_arrow_schema(_RECORDS_SCHEMA)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with the given columns of the record that each revisit refers to.

    It is null for non-revisit records and when the referenced record is missing. `records` is
    evaluated several times, so pass a materialized DataFrame.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit)
    originals = non_revisits.select(
        F.col("record_id").alias("refers_to_record"),
        F.struct(*columns).alias("original"),
    ).dropDuplicates(["refers_to_record"])
    revisits = salted_join(
        records.where(is_revisit), originals, "refers_to_record", "record_id", "left"
    )
    return non_revisits.unionByName(revisits, allowMissingColumns=True)


def _resolve_filesystem(hadoop_path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        quote(hadoop_path.replace("s3a://", "s3://"), safe=":/@")
    )


def _rows(batches: Iterator[pa.RecordBatch], chunk_size: int = 256) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()


def _encode_page_record(page: dict, captured_at: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        name = f"{page_id}/{page['digest']}"
        return f"<{uuid5(NAMESPACE_URL, name).urn}>"

    is_revisit = page["original_id"] not in (None, page["page_id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": captured_at,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": labelled_digest(page["payload"]),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields["Page-ID"] = page["page_id"]
    http_header = _HTTP_HEADER_TEMPLATE % len(page["payload"])
    if not is_revisit:
        return encode_record(fields, http_header + page["payload"])
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(page["original_id"]),
    }
    return encode_record(fields | revisit_fields, http_header)


def _read_archive(uri: str, strict: bool) -> Iterator[pa.RecordBatch]:
    arrow_fs, path = _resolve_filesystem(uri)
    rows, buffered_bytes = [], 0
    with arrow_fs.open_input_file(path) as archive:
        for record in read_records(archive):
            if strict and record.problem:
                raise ValueError(f"{uri} at byte {record.offset}: {record.problem}")
            rows.append(_record_to_row(uri, record))
            buffered_bytes += len(record.payload or b"")
            if buffered_bytes >= BLOCK_BYTES or len(rows) == _RECORDS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _record_to_row(uri: str, record: Record) -> dict:
    return vars(record) | {
        "archive": uri,
        "record_id": record.fields.get("warc-record-id"),
        "record_type": record.fields.get("warc-type"),
        "url": record.fields.get("warc-target-uri"),
        "refers_to_record": record.fields.get("warc-refers-to"),
    }
