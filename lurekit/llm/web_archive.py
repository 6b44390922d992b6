"""Web captures written as WARC records and assembled again.

A capture is a transaction of three records: the request, the response (or a
revisit of an equal earlier payload) and metadata.  Request and metadata name
the response in ``WARC-Concurrent-To``; reading joins them on that identifier
into one nested row.

Archives are gzip-compressed text that Spark writes and reads itself, so they
lie on any file system it reaches.  Every record starts with the archive's own
``WARC-Warcinfo-ID``, drawn when it is written: that line separates records on
reading, and no payload can contain it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lurekit.plans.tables import read_table, work_dir

#: Payloads with fewer bytes are stored again rather than referred to.
LEAST_REVISIT_BYTES = 1000
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def separator(archive_id: str) -> str:
    return f"WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:{archive_id}>\r\n"


def _record(kind: str | Column, record_id: Column, fields: list[tuple[str, Column]], block: Column) -> Column:
    """A record without its last line feed, which the writer adds; fields that are null are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    named = [("WARC-Type", kind), ("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), record_id, F.lit(">"))), *fields, ("Content-Length", F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws("\r\n", *(F.concat(F.lit(f"{name}: "), value) for name, value in named)), F.lit("\r\n\r\n"), block, F.lit("\r\n\r"))


def with_revisits(pages: DataFrame) -> DataFrame:
    """Add ``digest``, ``payload_bytes`` and ``refers_to``.

    Of equal payloads the one with the largest ``page_id`` is stored.  Only
    identifiers and digests are grouped; repeated rows of that page are all
    stored.
    """
    keyed = pages.withColumn("digest", F.sha1(F.col("html").cast("binary"))).withColumn("payload_bytes", F.octet_length("html").cast("long"))
    large = F.col("payload_bytes") >= LEAST_REVISIT_BYTES
    stored = keyed.where(large).groupBy("digest").agg(F.max("page_id").alias("stored_id"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    return keyed.join(stored, "digest", "left").withColumn("refers_to", F.when(large & (F.col("stored_id") != F.col("page_id")), F.col("stored_id"))).drop("stored_id")


def write_archive(pages: DataFrame, path: str, archive_id: str) -> None:
    """Write ``page_id``, ``url`` and ``html`` of every row as one transaction.

    A null page is an empty payload and a null address is left out; control
    characters in addresses are dropped, as they would end the header.
    """
    known = with_revisits(pages.select("page_id", F.regexp_replace("url", r"\p{Cntrl}", "").alias("url"), F.coalesce("html", F.lit("")).alias("html")))
    known = known.withColumns({"capture": F.uuid(), "request": F.uuid(), "metadata": F.uuid()})
    revisit = F.col("refers_to").isNotNull()
    address = ("WARC-Target-URI", F.col("url"))
    concurrent = ("WARC-Concurrent-To", F.concat(F.lit("<urn:uuid:"), F.col("capture"), F.lit(">")))
    records = F.array(
        _record("request", F.col("request"), [address, concurrent], F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1\r\n\r\n"))),
        _record(
            F.when(revisit, "revisit").otherwise("response"), F.col("capture"),
            [address, ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))), ("WARC-Profile", F.when(revisit, REVISIT_PROFILE))],
            F.concat(F.lit(f"{HTTP_HEAD}\r\n\r\n"), F.when(revisit, "").otherwise(F.col("html"))),
        ),
        _record(
            "metadata", F.col("metadata"), [address, concurrent],
            F.concat_ws("\r\n", F.concat(F.lit("page-id: "), F.col("page_id").cast("string")), F.concat(F.lit("payload-length: "), F.col("payload_bytes").cast("string")), F.concat(F.lit("refers-to-page: "), F.col("refers_to").cast("string"))),
        ),
    )
    lines = known.select(F.explode(records).alias("value")).select(F.concat(F.lit(separator(archive_id)), "value"))
    lines.write.option("lineSep", "\n").option("compression", "gzip").text(path)


def read_records(spark: SparkSession, path: str, archive_id: str) -> DataFrame:
    """Every record as ``head`` (its header lines) and ``block``.

    A record whose block is not as long as its header says fails the job.
    """
    found = spark.read.option("lineSep", separator(archive_id)).text(path).where(F.col("value") != "")
    parts = found.select(F.substring_index("value", "\r\n\r\n", 1).alias("head"), "value")
    block = F.expr("substring(value, length(head) + 5, length(value) - length(head) - 8)")
    whole = F.octet_length("block") == _field("head", "Content-Length").cast("int")
    return parts.select("head", block.alias("block")).withColumn("block", F.when(whole, F.col("block")).otherwise(F.raise_error(F.lit("a record is cut short"))))


def _field(column: str, name: str) -> Column:
    value = F.regexp_extract(column, rf"(?:^|\n){name}: ([^\r\n]*)", 1)
    return F.when(value != "", value)


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id``, ``url`` and structs ``request``, ``response``, ``metadata``.

    A capture without request or metadata record has a null struct there.
    """
    kind = _field("head", "WARC-Type")
    main = records.where(kind.isin("response", "revisit")).select(
        _field("head", "WARC-Record-ID").alias("capture_id"), _field("head", "WARC-Target-URI").alias("url"),
        F.struct(
            kind.alias("record_type"),
            F.regexp_replace(_field("head", "WARC-Payload-Digest"), "^sha1:", "").alias("stated_digest"),
            F.expr("sha1(cast(substring(block, instr(block, '\\r\\n\\r\\n') + 4) as binary))").alias("digest"),
            F.expr("octet_length(substring(block, instr(block, '\\r\\n\\r\\n') + 4))").cast("long").alias("payload_bytes"),
            F.expr("substring(block, instr(block, '\\r\\n\\r\\n') + 4)").alias("payload"),
        ).alias("response"),
    )
    joined = _field("head", "WARC-Concurrent-To").alias("capture_id")
    requests = records.where(kind == "request").select(joined, F.struct(F.substring_index("block", "\r\n", 1).alias("line")).alias("request"))
    metadata = records.where(kind == "metadata").select(
        joined,
        F.struct(*(_field("block", name).cast("long").alias(name.replace("-", "_")) for name in ("page-id", "payload-length", "refers-to-page"))).alias("metadata"),
    )
    return main.join(requests, "capture_id", "left").join(metadata, "capture_id", "left")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archive back and report each page's record and payload."""
    path, archive_id = work_dir(spark, "archive"), str(uuid.uuid4())
    write_archive(read_table(spark, folder, "pages"), path, archive_id)
    captures = assemble(read_records(spark, path, archive_id))
    revisit = F.col("response.record_type") == "revisit"
    return captures.select(
        F.col("metadata.page_id").alias("page_id"),
        F.when(revisit, F.col("metadata.payload_length")).otherwise(F.col("response.payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("response.stated_digest")).otherwise(F.col("response.digest")).alias("payload_digest"),
        F.col("response.record_type").alias("record_type"),
        F.col("metadata.refers_to_page").alias("refers_to"),
    )
