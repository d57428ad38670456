"""Archive records against the rules for responses and revisits, and payloads restored byte for byte."""

import hashlib
from datetime import datetime, timedelta, timezone

import pytest

from candlewatch.llm import warc

LONG = "<p>héllo</p>" * 20


def made_up_pages(spark):
    rows = [(5, "http://a/", LONG), (2, "http://b/\r\nWARC-Type: forged", LONG), (9, None, LONG), (1, "u", "tiny"), (3, "u", "tiny"),
            (4, "u", None), (6, "u", ""), (7, "u", LONG + "x"), (7, "u", LONG + "x"), (None, "u", LONG), (None, "u", "y" * 100)]
    return rows, spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, digest int")


def test_index_and_payloads(spark):
    rows, pages = made_up_pages(spark)
    archive = warc.write_archive(pages)
    want = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        first = {LONG: 2, LONG + "x": 7}.get(html)
        revisit = first is not None and page_id != first
        want.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", first if revisit else None))
    key = lambda row: tuple(map(str, row))
    assert sorted(map(tuple, warc.archive_index(archive).collect()), key=key) == sorted(want, key=key)
    restored = [(r.page_id, bytes(r.payload)) for r in warc.restored_pages(archive).collect()]
    assert sorted(restored, key=key) == sorted(((p, (h or "").encode()) for p, _, h in rows), key=key)
    assert archive.payloads.count() == 5
    records = {r.page_id: bytes(r.record) for r in warc.archived_records(archive).collect()}
    assert records[2].startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and records[2].endswith(LONG.encode() + b"\r\n\r\n")
    assert b"Content-Length: 0\r\n" in records[5] and b"Refers-To: <urn:page:2>" in records[5]
    assert warc.archive_index(warc.write_archive(pages.limit(0))).count() == 0


def test_damaged_payload_stops_the_query(spark):
    _, pages = made_up_pages(spark)
    archive = warc.write_archive(pages)
    damaged = warc.Archive(archive.headers, archive.payloads.selectExpr("digest", "cast('changed' as binary) payload"))
    with pytest.raises(Exception, match="damaged payload"):
        warc.archive_index(damaged).collect()


def test_records_have_all_mandatory_fields(spark):
    _, pages = made_up_pages(spark)
    captured = datetime(2025, 3, 1, 9, 30, tzinfo=timezone(timedelta(hours=9)))
    for row in warc.archived_records(warc.write_archive(pages.where("page_id is not null"), captured_at=captured)).collect():
        head, body = bytes(row.record).split(b"\r\n\r\n", 1)
        version, *lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and len(fields) == len(lines)
        assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= set(fields)
        assert fields["WARC-Date"] == "2025-03-01T00:30:00Z" and len(body) == int(fields["Content-Length"]) + 4
        assert ("WARC-Profile" in fields) == (fields["WARC-Type"] == "revisit") == ("WARC-Refers-To" in fields)
