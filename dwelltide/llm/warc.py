"""A content-addressed archive of web captures.

An archive folder holds two Parquet datasets. ``headers`` has one row per WARC
record with its header block exactly as written; ``payloads`` has each distinct
payload once, under its SHA-256. A join on that digest gives back the records, and
every payload is checked against its digest when it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _field(name: str, value: Column) -> Column:
    """One header line; nothing where the value is null. Line ends in a value are escaped."""
    safe = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit(CRLF)), F.lit(""))


def header_value(header: Column, name: str) -> Column:
    """The value of one header line, or null."""
    found = F.regexp_extract(header, rf"(?i)\r\n{name}: ([^\r\n]*)", 1)
    return F.when(found != "", found)


def write_archive(pages: DataFrame, path: str, captured: str = "2026-01-01T00:00:00Z",
                  min_revisit_bytes: int = 1000) -> None:
    """Write one record for each row of ``pages`` (``page_id``, ``url``, ``html``).

    The payload is ``html`` in UTF-8, empty for a null. Among records with equal
    payloads of at least ``min_revisit_bytes`` bytes, the one with the largest
    ``page_id`` is the ``response`` and the others are ``revisit`` records that refer
    to it; shorter payloads are always responses. Repeated page ids give repeated
    records. ``path`` must not exist; ``captured`` is the records' date.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    records = pages.select("page_id", "url", body.alias("payload")).select(
        "page_id", "url", F.sha2("payload", 256).alias("digest"), F.sha1("payload").alias("sha1"),
        F.octet_length("payload").alias("size"))
    first = records.where(F.col("size") >= min_revisit_bytes).groupBy("digest") \
        .agg(F.max("page_id").alias("original"))
    joined = records.join(first, "digest", "left")
    revisit = F.coalesce(F.col("page_id") != F.col("original"), F.lit(False))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.col("size").cast("string"), F.lit(CRLF + CRLF))
    header = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", urn("page_id")),
        _field("WARC-Date", F.lit(captured)),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _field("WARC-Profile", F.when(revisit, PROFILE)),
        _field("WARC-Refers-To", F.when(revisit, urn("original"))),
        _field("Content-Type", F.lit("application/http; msgtype=response")),
        _field("Content-Length", (F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))).cast("string")),
        F.lit(CRLF), http)
    joined.select("digest", header.alias("header")).write.parquet(f"{path}/headers")
    pages.select(body.alias("payload")).groupBy(F.sha2("payload", 256).alias("digest")) \
        .agg(F.first("payload").alias("payload")).write.parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: ``header`` (the exact bytes before the payload, as text),
    ``payload``, ``payload_bytes``, ``payload_digest`` (SHA-1, hexadecimal) and
    ``verified``, which is false if the stored payload doesn't match its digests.

    Revisit records come with the payload of the record they refer to.
    """
    stored = spark.read.parquet(f"{path}/payloads").select(
        "digest", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"), (F.sha2("payload", 256) == F.col("digest")).alias("intact"))
    joined = spark.read.parquet(f"{path}/headers").join(stored, "digest", "left")
    matches = header_value(F.col("header"), "WARC-Payload-Digest") == F.concat(F.lit("sha1:"), F.col("payload_digest"))
    return joined.select("header", "payload", "payload_bytes", "payload_digest",
                         F.coalesce(F.col("intact") & matches, F.lit(False)).alias("verified"))


def page_number(urn: Column) -> Column:
    """The page id inside a record id, null for a record of a page without one."""
    return F.regexp_extract(urn, r"<urn:page:(-?\d+)>", 1).try_cast("long")


def write_warc_files(archive: DataFrame, path: str) -> None:
    """Write records from :func:`read_archive` as WARC 1.1 files, revisits without payload."""
    revisit = header_value(F.col("header"), "WARC-Type") == "revisit"
    body = F.when(revisit, F.lit("")).otherwise(F.decode("payload", "UTF-8"))
    archive.select(F.concat("header", body).alias("value")).write.option("lineSep", CRLF + CRLF).text(path)
