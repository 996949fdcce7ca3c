"""Content-addressed web archive: WARC records with every payload stored once.

An archive folder holds two tables. ``payloads`` maps a SHA-256 digest to the payload bytes,
``records`` keeps each record's exact header block beside the digest of its payload. Joining
them gives back the original records byte for byte.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..session import work_dir
from ..tables import read_table

VERSION = "WARC/1.1"
CAPTURE_TIME = "1970-01-01T00:00:00Z"
END = "\r\n\r\n"


@F.pandas_udf(StringType())
def base32_digest(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Hexadecimal digests in the base32 form that WARC headers carry."""
    for hexes in parts:
        yield hexes.map(lambda h: base64.b32encode(bytes.fromhex(h)).decode())


def record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def to_records(pages: DataFrame, min_payload: int = 0, captured: str = CAPTURE_TIME) -> DataFrame:
    """One WARC record per page: ``page_id``, its exact ``header`` block, ``digest``, ``payload``.

    Of the pages with equal payloads of at least ``min_payload`` bytes, the one with the largest
    ``page_id`` becomes a response record and the others become revisit records that refer to
    it; all smaller ones are responses. A null html is an empty payload, a null url is left out of
    the header. Rows that repeat the largest id with the same payload are all responses, and a
    page without an id revisits like any other unless no page of its payload has one.
    Every row keeps its payload here; ``write_archive`` stores equal ones once.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    records = pages.select("page_id", F.col("url").cast("string").alias("url"), payload.alias("payload"))
    records = records.withColumns({"digest": F.sha2("payload", 256), "bytes": F.octet_length("payload").cast("long"),
                                   "sha1": F.sha1("payload")})
    newest = records.groupBy("digest").agg(F.max("page_id").alias("newest"))
    revisit = (F.col("bytes") >= min_payload) & F.col("newest").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("newest"))
    kind = F.when(revisit, "revisit").otherwise("response")

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    # Line breaks in a url would end its header line.
    url = F.regexp_replace("url", r"[\r\n]", "")
    header = F.concat(
        F.lit(VERSION + "\r\n"), line("WARC-Type", kind),
        line("WARC-Record-ID", F.coalesce(record_id(F.col("page_id")), F.lit("<urn:page:>"))),
        line("WARC-Date", F.lit(captured)),
        F.coalesce(line("WARC-Target-URI", url), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_digest("sha1"))),
        F.when(revisit, F.concat(
            line("WARC-Refers-To", record_id(F.col("newest"))),
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(revisit, 0).otherwise(F.col("bytes")).cast("string")))
    return records.join(newest, "digest").select("page_id", header.alias("header"), "digest", "payload")


def write_archive(records: DataFrame, path: str) -> None:
    """Store ``records`` of ``to_records`` in a new archive folder; equal payloads take space once."""
    records.select("page_id", "header", "digest").write.parquet(f"{path}/records")
    # Payloads with equal SHA-256 are equal, so any one of them stands for all.
    payloads = records.select("digest", "payload").dropDuplicates(["digest"])
    payloads.write.parquet(f"{path}/payloads")


def header_value(name: str) -> Column:
    """The value of a header line, or null."""
    found = F.regexp_extract("header", rf"\r\n{name}: ([^\r\n]*)\r\n", 1)
    return F.when(found != "", found)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Join headers and payloads again: ``page_id``, ``header``, ``payload`` and the WARC ``record``.

    A revisit record has no block of its own, but its ``payload`` is the one that it refers to.
    A payload that does not match its digest stops the read.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    intact = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))))
    records = spark.read.parquet(f"{path}/records").join(payloads.select("digest", intact.alias("payload")), "digest")
    block = F.when(header_value("WARC-Type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return records.select("page_id", "header", "payload", F.concat(
        F.concat("header", F.lit("\r\n")).cast("binary"), block, F.lit(END).cast("binary")).alias("record"))


def archive_index(archive: DataFrame) -> DataFrame:
    """What the stored records say of each page: payload size and digest, record type, referred page."""
    refers_to = F.regexp_extract(F.coalesce(header_value("WARC-Refers-To"), F.lit("")), "^<urn:page:(.*)>$", 1)
    return archive.select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.regexp_replace(header_value("WARC-Payload-Digest"), "^sha1:", "").alias("payload_digest"),
        header_value("WARC-Type").alias("record_type"),
        F.when(refers_to != "", refers_to).cast(archive.schema["page_id"].dataType).alias("refers_to"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages under the session's shared folder and list what the archive holds."""
    path = work_dir(spark, "web-archive")
    write_archive(to_records(read_table(spark, tables_dir, "pages")), path)
    return archive_index(read_archive(spark, path))
