"""Read and write web pages as dictionary-compressed WARC archives.

Executors read and write the files directly, so the folder must be accessible to Arrow on every
executor: a shared mount, HDFS, or an object store.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import count
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    sha1,
    struct,
    unhex,
    xxhash64,
)

from fieldops.llm import warc_files
from fieldops.llm.columns import id_sort_key, text_or_empty
from fieldops.llm.workers import map_batches, iter_slices
from fieldops.operators.joins import look_up
from fieldops.sources import files
from fieldops.sources.scratch import materialize

RESPONSE, REVISIT = "response", "revisit"

# The WARC 1.1 profile for a revisit record whose payload is identical to the referenced record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_NO_URL = "about:invalid#no-url"
_INVALID_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BYTES_PER_BATCH = 1 << 22
_BYTES_PER_READ_TASK = 1 << 27
_MANIFEST_SCHEMA = "path string, records bigint, bytes bigint"
_RECORD_SCHEMA = """record_id string, record_type string, refers_to string, page_id bigint, url string,
    payload_digest string, payload binary"""


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    max_file_bytes: int = 1 << 30,
    level: int = 3,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per page and return a manifest of each file's ``path`` and size.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the first page by id, then URL, is
    stored as a response and the rest as revisits of it. Fully duplicated rows likewise yield one
    response. Null HTML becomes an empty payload. Spaces and control characters in URLs are
    percent-encoded. Empty input produces no files, and extra columns are not stored.

    Task retries are idempotent and rewrite the same files. The manifest is committed to the folder
    after all files are written. The write fails if the folder already contains a manifest.
    """
    spark = pages.sparkSession
    folder = files.qualify_path(spark, folder)
    crawl_id = uuid.uuid4()
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        parts = (
            batch[rows] for batch in batches for rows in iter_slices(batch["payload"])
        )
        records = (
            _encode(row, crawl_id, warc_date)
            for part in parts
            for row in part.to_pylist()
        )
        for file_index in count():
            name = f"{crawl_id.hex[:12]}-{TaskContext.get().partitionId():05d}-{file_index:03d}"
            path = f"{folder}/{name}.warc.zst"
            record_count, size = warc_files.write_file(
                path, records, max_file_bytes, level
            )
            if not record_count:
                return
            yield [[path], [record_count], [size]]

    manifest = map_batches(
        _plan_records(pages, min_revisit_bytes), write_partition, _MANIFEST_SCHEMA
    )
    manifest.write.parquet(f"{folder}/manifest.parquet")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of files that ``write_archives`` wrote to a folder."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest.parquet")


def read_archives(manifest: DataFrame) -> DataFrame:
    """Read response and revisit records from the manifest's files. A revisit's ``payload`` is null.

    Fails if a payload does not match its digest, or a file's record count differs from ``records``.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        rows, batch_bytes = [], 0
        for fields, block in (
            record for entry in entries for record in _read_validated_records(**entry)
        ):
            rows.append(_decode(fields, block))
            batch_bytes += len(block)
            if batch_bytes >= _BYTES_PER_BATCH:
                yield list(zip(*rows, strict=True))
                rows, batch_bytes = [], 0
        if rows:
            yield list(zip(*rows, strict=True))

    total_bytes = manifest.agg(F.sum("bytes")).first()[0] or 0
    num_partitions = max(
        manifest.sparkSession.sparkContext.defaultParallelism,
        total_bytes // _BYTES_PER_READ_TASK,
    )
    repartitioned = manifest.select("path", "records").repartitionByRange(
        num_partitions, xxhash64("path")
    )
    return map_batches(repartitioned, read_partition, _RECORD_SCHEMA)


def resolve_revisits(
    records: DataFrame, inherited_cols: Sequence[str] = ("payload",)
) -> DataFrame:
    """Populate each revisit's ``inherited_cols`` from the response it refers to.

    Adds that response's page id as ``original_page_id``, which is null for response records.
    Revisits whose response is missing from the input get nulls.
    """
    records = materialize(records)
    is_revisit = col("record_type") == REVISIT
    originals = records.filter(~is_revisit).select(
        col("record_id").alias("refers_to"),
        col("page_id").alias("original_page_id"),
        *inherited_cols,
    )
    revisits = records.filter(is_revisit).drop(*inherited_cols)
    resolved = look_up(revisits, originals, ["refers_to"], row_id=["record_id"])
    return records.filter(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return one row per WARC record, in an order that is deterministic across task retries.

    Duplicate payloads are dropped before the shuffle, and revisits are identified without payloads.
    """
    payload = text_or_empty("html").cast("binary")
    rows = pages.select(
        "page_id",
        make_valid_utf8("url").alias("url"),
        unhex(sha1(payload)).alias("digest"),
        octet_length(payload).alias("size"),
        payload.alias("payload"),
    )
    is_dedup_eligible = col("size") >= min_revisit_bytes
    sort_keys = id_sort_key("page_id"), "url"

    row_number = F.row_number().over(Window.partitionBy("digest").orderBy(*sort_keys))
    records = (
        rows.filter(is_dedup_eligible)
        .withColumn("nth", row_number)
        .filter("nth = 1")
        .drop("nth")
    )
    if min_revisit_bytes > 0:
        small_pages = rows.filter(~is_dedup_eligible).withColumn(
            "serial", monotonically_increasing_id()
        )
        records = records.unionByName(
            materialize(small_pages), allowMissingColumns=True
        )

    metadata = rows.filter(is_dedup_eligible).drop("payload")
    metadata = materialize(metadata.withColumn("serial", monotonically_increasing_id()))
    originals = materialize(
        metadata.groupBy("digest")
        .agg(
            F.min(struct(*sort_keys, "serial")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
        .drop("copies")
    )
    revisits = (
        look_up(metadata, originals, ["digest"], row_id=["serial"], how="inner")
        .filter("serial != original.serial")
        .withColumn("original", coalesce("original.url", lit(_NO_URL)))
        .sortWithinPartitions("serial")
    )
    return records.unionByName(revisits, allowMissingColumns=True)


def _encode(row: dict, crawl_id: uuid.UUID, warc_date: str) -> bytes:
    def make_record_id(record_type: str, serial: int | None) -> str:
        return f"<{uuid.uuid5(crawl_id, f'{record_type} {digest} {serial}').urn}>"

    digest = base64.b32encode(row["digest"]).decode()
    record_type = RESPONSE if row["original"] is None else REVISIT
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": make_record_id(record_type, row["serial"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _NO_URL if row["url"] is None else _escape_url(row["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": row["page_id"],
    }
    if record_type == REVISIT:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": make_record_id(RESPONSE, None),
            "WARC-Refers-To-Target-URI": _escape_url(row["original"]),
            "WARC-Refers-To-Date": warc_date,
        }
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {row['size']}\r\n\r\n"
    )
    return warc_files.encode_record(
        fields, http_header.encode() + (row["payload"] or b"")
    )


def _escape_url(url: str) -> str:
    return _INVALID_URL_CHARS.sub(lambda match: quote(match[0]), url)


def _read_validated_records(
    path: str, records: int | None
) -> Iterator[warc_files.Record]:
    actual_count = 0
    for fields, block in warc_files.read_file(path):
        actual_count += 1
        if fields.get("warc-type") in (RESPONSE, REVISIT):
            yield fields, block
    if records not in (None, actual_count):
        raise ValueError(
            f"{path} has {actual_count} records, not the {records} that were written."
        )


def _decode(fields: dict[str, str], block: bytes) -> tuple:
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    payload = None
    if fields["warc-type"] == RESPONSE:
        payload = block.partition(b"\r\n\r\n")[2]
        expected_digest = digest
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if algorithm == "sha1" and expected_digest != digest:
            raise ValueError(f"The payload of {fields['warc-record-id']} is damaged.")
    page_id = fields.get("page-id")
    url = fields.get("warc-target-uri")
    return (
        fields["warc-record-id"],
        fields["warc-type"],
        fields.get("warc-refers-to"),
        page_id and int(page_id),
        None if url == _NO_URL else url,
        digest,
        payload,
    )
