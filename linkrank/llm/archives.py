"""Write web pages as WARC archives without storing a payload twice, and read them back.

Headers, without the payloads, are grouped by payload digest; of the pages with one
payload, the one with the smallest id becomes the response, and the others become
revisit records that refer to it. Payloads then meet their headers page by page, so
that the copies of a common one stay apart. Archives are written by Spark's text writer, whose
line separator is exactly the end of a WARC record, so a failed task leaves no
half-written file. Each file is one gzip stream.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.joins import join_counted
from linkrank.llm.scratch import new_path, save, shuffles_dropped

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_ID = "urn:page:"
_END = "\r\n\r\n"

RECORD_FIELDS = (
    "page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)


def resolve_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``payload``, ``digest`` and ``refers_to`` to pages; null ``refers_to`` means response.

    Payloads under ``min_bytes`` are never revisited. A null html is an empty
    payload. Repeated rows of the smallest id are all responses, and a page
    without an id revisits the smallest id there is.
    """
    payload = F.coalesce("html", F.lit(""))
    records = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    headers = save(records.where(F.octet_length("payload") >= min_bytes).select("page_id", "digest"), "headers")
    payloads = headers.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
    originals = save(payloads.where("n > 1"), "originals")
    copies = join_counted(headers, originals, "digest").where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
    revisits = copies.distinct().withColumnsRenamed({"page_id": "copy_id", "digest": "copy_digest"})
    same = F.col("page_id").eqNullSafe(F.col("copy_id")) & (F.col("digest") == F.col("copy_digest"))
    return records.join(revisits, same, "left").drop("copy_id", "copy_digest")


def _header(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def warc_record(written: Column) -> Column:
    """The text of one record, without the two line ends that close it."""
    page = lambda c: F.concat(F.lit(f"<{_RECORD_ID}"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        _header("Content-Length", F.octet_length("payload").cast("string")),
        F.lit("\r\n"),
    )
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]+", "%20")
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _header("WARC-Record-ID", page("page_id")),
        _header("WARC-Date", F.date_format(written, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", url),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(
            revisit,
            F.concat(_header("WARC-Profile", F.lit(_REVISIT_PROFILE)), _header("WARC-Refers-To", page("refers_to"))),
        ).otherwise(F.lit("")),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _header("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )


def write_archives(pages: DataFrame, path: str, min_bytes: int = 100, records_per_file: int = 2000) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new folder.

    Other columns are ignored. ``records_per_file`` bounds a file's size, which
    a reader holds in memory in compressed form.
    """
    written = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    records = resolve_revisits(pages, min_bytes).select(warc_record(written).alias("record"))
    with shuffles_dropped(pages.sparkSession):
        (
            records.write.option("lineSep", _END)
            .option("compression", "gzip")
            .option("maxRecordsPerFile", records_per_file)
            .text(path)
        )


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    fields = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode("utf-8").rstrip("\r\n").partition(": ")
        fields[name.lower()] = value
    return fields


def _page_id(record_id: str) -> int | None:
    digits = record_id.strip("<>").removeprefix(_RECORD_ID)
    return int(digits) if digits else None


def parse_records(content: bytes, with_payload: bool) -> Iterator[dict]:
    """The records of one archive file, read by their declared lengths."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)))
    while stream.readline().startswith(b"WARC/"):
        fields = _headers(stream)
        block = io.BytesIO(stream.read(int(fields["content-length"])))
        stream.read(len(_END))
        block.readline()
        http, payload = _headers(block), block.read()
        response = fields["warc-type"] == "response"
        declared = fields["warc-payload-digest"].removeprefix("sha256:")
        if response and hashlib.sha256(payload).hexdigest() != declared:
            raise ValueError(f"payload of {fields['warc-record-id']} does not match its digest")
        yield {
            "page_id": _page_id(fields["warc-record-id"]),
            "url": fields["warc-target-uri"],
            "record_type": fields["warc-type"],
            "refers_to": None if response else _page_id(fields["warc-refers-to"]),
            "payload_bytes": int(http["content-length"]),
            "payload_digest": declared,
            "payload": payload if response and with_payload else None,
        }


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record under ``path``; revisits and skipped payloads have a null payload.

    Every payload is checked against its digest.
    """
    fields = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    schema = pa.schema(list(zip(fields, kinds)))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for record in parse_records(content.as_py(), with_payload):
                    rows.append(record)
                    held += len(record["payload"] or b"")
                    if held > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(parse, RECORD_FIELDS)


def restore_payloads(records: DataFrame) -> DataFrame:
    """Give revisit records the payload of the response they refer to."""
    originals = records.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("payload").alias("original")
    )
    joined = records.join(originals.dropDuplicates(["refers_to"]), "refers_to", "left")
    return joined.withColumn("payload", F.coalesce("payload", "original")).select(records.columns)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and list what the archives hold for each of them."""
    path = new_path(spark, "archives")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    return read_archives(spark, path, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
