"""Web archive that stores every payload once.

A payload's SHA-256 is its address.  One table holds the distinct payloads, another the exact header of each record.
A record whose payload another one already carries is a revisit of that response.  The full record is the join of
both tables, and reading checks each payload against its address.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewatch.llm.storage import stored

#: Payloads below this size are not worth a reference: each record with one is a response.
REVISIT_BYTES = 100
END = "\r\n"
#: Tells readers of a revisit that its payload is identical to that of the record it refers to.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass
class Archive:
    """``headers``: page_id, digest and header.  ``payloads``: digest and payload, one row for each digest."""

    headers: DataFrame
    payloads: DataFrame


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing if the value is null; control characters in it are percent-encoded."""
    clean = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit(END)), F.lit(""))


def write_archive(pages: DataFrame, revisit_bytes: int = REVISIT_BYTES, captured_at: datetime | None = None) -> Archive:
    """Archive every row of ``pages`` (page_id, url, html); further columns are ignored.

    ``captured_at`` is the date of all records, with its time zone; by default they bear the time of this call.

    A null html is an empty payload.  Of records with equal payloads of ``revisit_bytes`` or more, those with the
    smallest page_id are responses (more than one only if the page_id is repeated) and the others revisits.
    Records without a page_id are revisits, unless no record with that payload has one.
    """
    date = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    records = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    payloads = stored(records.select("digest", "payload").dropDuplicates(["digest"]), "archive-payloads")
    keys = records.select("page_id", "url", "digest", F.octet_length("payload").alias("size"))
    firsts = keys.where(F.col("size") >= revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("first_id"))
    placed = keys.join(firsts, "digest", "left")
    is_revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    urn = lambda column: F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))
    header = F.concat(
        F.lit(f"WARC/1.1{END}"),
        _field("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", urn("page_id")),
        _field("WARC-Date", F.lit(date.strftime("%Y-%m-%dT%H:%M:%SZ"))),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _field("WARC-Profile", F.when(is_revisit, REVISIT_PROFILE)),
        _field("WARC-Refers-To", F.when(is_revisit, urn("first_id"))),
        _field("Content-Length", F.when(is_revisit, 0).otherwise(F.col("size")).cast("string")),
        F.lit(END),
    )
    return Archive(stored(placed.select("page_id", "digest", header.alias("header")), "archive-headers"), payloads)


def header_value(name: str, header: str = "header") -> Column:
    """The value of a header line, null if there is none."""
    found = F.regexp_extract(header, rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(found != "", found)


def archived_records(archive: Archive) -> DataFrame:
    """The WARC bytes of every record: page_id and record (header, the payload of a response, two line ends)."""
    responses = F.when(header_value("WARC-Type") == "response", F.col("payload")).otherwise(F.lit(b""))
    record = F.concat(F.encode("header", "UTF-8"), responses, F.lit(f"{END}{END}".encode()))
    return archive.headers.join(archive.payloads, "digest").select("page_id", record.alias("record"))


def restored_pages(archive: Archive) -> DataFrame:
    """The original payload of every record, revisits included: page_id and payload."""
    return archive.headers.join(archive.payloads, "digest").select("page_id", "payload")


def archive_index(archive: Archive) -> DataFrame:
    """What the archive holds, read from its headers and payloads, one row for each record.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to.  Digest and size are taken from the
    stored payload; a payload that does not match its address stops the query.
    """
    actual = F.sha2("payload", 256)
    verified = F.when(actual == F.col("digest"), actual).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))))
    contents = archive.payloads.select("digest", verified.alias("payload_digest"), F.octet_length("payload").cast("long").alias("payload_bytes"))
    headers = archive.headers.select(
        F.regexp_extract(header_value("WARC-Record-ID"), r"(-?\d+)>", 1).try_cast("long").alias("page_id"),
        F.replace(header_value("WARC-Payload-Digest"), F.lit("sha256:"), F.lit("")).alias("digest"),
        header_value("WARC-Type").alias("record_type"),
        F.regexp_extract(header_value("WARC-Refers-To"), r"(-?\d+)>", 1).try_cast("long").alias("refers_to"),
    )
    return headers.join(contents, "digest").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
