"""Read and write web pages as WARC archives, deduplicating identical payloads."""

from collections.abc import Iterator
from datetime import datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stockhouse.llm.batches import BLOCK_BYTES, Batches, map_batches
from stockhouse.llm.documents import text_or_empty
from stockhouse.llm.storage import (
    commit_manifest,
    has_manifest,
    create_output_folder,
    open_file,
    publishing,
    read_manifest,
)
from stockhouse.llm.warc_records import (
    CorruptRecordError,
    Record,
    build_gzip_member,
    read_records,
)
from stockhouse.operators.joins import lookup_join
from stockhouse.sources.arrow_files import ArrowFiles
from stockhouse.sources.scratch import materialize

# The revisit profile that ISO 28500 defines for an unchanged payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_UNSAFE_IN_URI = {code: quote(chr(code)) for code in (*range(0x21), 0x7F)}

_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to_record": "warc-refers-to",
    "url": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
    "page_id": "page-id",
}
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "stored_bytes": pa.int64(),
        **dict.fromkeys(_HEADER_COLUMNS, pa.string()),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    file_bytes: int = 2**28,
    gzip_level: int = 3,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to a new folder and return the file manifest.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest id is
    written as a response and the rest as revisits of it. ``captured_at`` is in UTC.

    A null html or url is written as empty, and whitespace in a url is percent-encoded. Duplicate rows
    produce duplicate records. Rows tied for the smallest id and rows with a null id are all written
    as responses. Other columns are ignored, and empty input produces no archives.
    """
    folder, store = create_output_folder(pages.sparkSession, folder), ArrowFiles.of(
        pages.sparkSession
    )
    payload = text_or_empty("html").cast("binary")
    record_hash = F.md5(F.concat_ws("\n", "page_id", "digest", "url"))
    records = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        text_or_empty("url").alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    ).withColumn(
        "record_id",
        F.regexp_replace(
            record_hash, "(.{8})(.{4})(.{4})(.{4})(.+)", "<urn:uuid:$1-$2-$3-$4-$5>"
        ),
    )
    revisits = _find_revisits(records.where(F.length("payload") >= min_revisit_bytes))
    date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Batches) -> Batches:
        rows = (
            row
            for batch in batches
            for i in range(0, len(batch), 256)
            for row in batch[i : i + 256].to_pylist()
        )
        members = (_serialise_page(row, date, gzip_level) for row in rows)
        for part, first_member in enumerate(members):
            entry = {
                "file": f"part-{TaskContext.get().partitionId():05d}-{part:03d}.warc.gz",
                "records": 0,
                "bytes": 0,
            }
            with publishing(store, f"{folder}/{entry['file']}") as file:
                for member in chain([first_member], members):
                    entry["records"] += 1
                    entry["bytes"] += file.write(member)
                    if entry["bytes"] >= file_bytes:
                        break
            yield pa.RecordBatch.from_pylist([entry])

    # Sort so that a retried task writes identical files.
    sorted_records = records.join(revisits, "record_id", "left").sortWithinPartitions(
        "record_id"
    )
    return commit_manifest(
        map_batches(
            sorted_records, write_partition, "file string, records long, bytes long"
        ),
        folder,
    )


def read_warc(
    spark: SparkSession, folder: str, strict: bool = True, with_payloads: bool = True
) -> DataFrame:
    """Read all records from the folder's ``*.warc.gz`` files, verifying framing and digests.

    Each file is streamed by one task. Corruption fails the job if ``strict``, and otherwise yields a row with
    a ``problem``. ``offset`` and ``stored_bytes`` locate a record's gzip member. If ``with_payloads`` is false,
    payloads are still verified and measured, but returned as null. If the folder has a manifest from
    ``write_warc``, a listed file that is missing or has a different size also counts as corruption.
    """
    store = ArrowFiles.of(spark)
    listing = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .load(folder)
    )

    def read_archive(path: str) -> Iterator[dict]:
        with open_file(store, path) as file:
            for record in read_records(file):
                if record.problem and strict:
                    raise CorruptRecordError(
                        f"{path} at byte {record.offset}: {record.problem}"
                    )
                yield _row(path, record, with_payloads)

    def read_partition(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for row in chain.from_iterable(
            read_archive(path)
            for batch in batches
            for path in batch["path"].to_pylist()
        ):
            rows.append(row)
            if (
                buffered_bytes := buffered_bytes
                + row["stored_bytes"]
                + len(row["payload"] or b"")
            ) >= BLOCK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    records = map_batches(
        listing.select("path"), read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )
    if has_manifest(spark, folder):
        mismatches = _find_manifest_mismatches(read_manifest(spark, folder), listing)
        if not strict:
            records = records.unionByName(mismatches, allowMissingColumns=True)
        elif mismatch := mismatches.first():
            raise CorruptRecordError(f"{folder}/{mismatch.file}: {mismatch.problem}")
    return records.withColumn("page_id", F.col("page_id").try_cast("long"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from the response it references, and add that page's id as ``refers_to``.

    If no such response has the same digest, ``payload``, ``payload_bytes`` and ``refers_to`` are null.
    """
    records = materialize(records)
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        "payload_digest",
        "payload_bytes",
        "payload",
    )
    revisits = records.where(is_revisit).drop("payload_bytes", "payload")
    resolved = lookup_join(
        revisits, originals.distinct(), ["refers_to_record", "payload_digest"]
    )
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _find_manifest_mismatches(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the ``file`` and ``problem`` for each archive in the manifest that is missing or has the wrong size."""
    actual_files = listing.select(
        F.substring_index("path", "/", -1).alias("file"), F.col("length").alias("bytes")
    )
    problem = F.format_string(
        "the listed archive of %d bytes is missing or has another size", "bytes"
    )
    return manifest.join(actual_files, ["file", "bytes"], "left_anti").select(
        "file", problem.alias("problem")
    )


def _find_revisits(records: DataFrame) -> DataFrame:
    """Map each record with a duplicate payload to its ``original``. Groups by digest to avoid shuffling payloads."""
    digests = materialize(records.dropna(subset="page_id").drop("payload"))
    originals = digests.groupBy("digest").agg(
        F.min(F.struct("page_id", "record_id", "url")).alias("original")
    )
    duplicates = lookup_join(
        digests,
        originals,
        ["digest"],
        "inner",
        F.col("page_id") > F.col("original.page_id"),
    )
    return materialize(duplicates.select("record_id", "original").distinct())


def _serialise_page(page: dict, date: str, gzip_level: int) -> bytes:
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": page["url"].translate(_UNSAFE_IN_URI),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers["Page-ID"] = page["page_id"]
    if original:
        headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        headers["WARC-Refers-To"] = original["record_id"]
        headers["WARC-Refers-To-Target-URI"] = original["url"].translate(_UNSAFE_IN_URI)
        headers["WARC-Refers-To-Date"] = date
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}\r\n\r\n"
    return build_gzip_member(
        headers,
        http_headers.encode() + (b"" if original else page["payload"]),
        gzip_level,
    )


def _row(path: str, record: Record, with_payload: bool) -> dict:
    return {
        "file": path,
        "offset": record.offset,
        "stored_bytes": record.stored_bytes,
        **{
            column: record.headers.get(header)
            for column, header in _HEADER_COLUMNS.items()
        },
        "payload_bytes": None if record.payload is None else len(record.payload),
        "payload": record.payload if with_payload else None,
        "problem": record.problem,
    }
