"""Pages survive a round trip through WARC archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import re
import tracemalloc
import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from footfall.llm import warc

PAGES = ["<p>one</p>", "", None, "é漢𝕏 " * 3000, "WARC/1.1\r\n\r\n0\r\n\r\n", "<p>one</p>", "x" * 10, "é漢𝕏 " * 3000, "\n", "y" * 100_000]


def gzip_members(data):
    """The content of each gzip member."""
    while data:
        member = zlib.decompressobj(31)
        yield member.decompress(data)
        assert member.eof
        data = member.unused_data


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(i, None if i == 4 else f"http://example.org/{i} \n{i}", h, "s") for i, h in enumerate(PAGES)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, segment string").repartition(3)


@pytest.mark.parametrize("least_revisit, segment_bytes", [(0, 1000), (11, 1 << 15)])
def test_round_trip(spark, pages, tmp_path, least_revisit, segment_bytes):
    folder = str(tmp_path / "warc")
    warc.write_archives(pages, folder, segment_bytes=segment_bytes, chunk_bytes=700, records_per_file=5, least_revisit=least_revisit)
    read = warc.read_pages(spark, folder)
    payloads = {r.page_id: r.payload for r in read.withColumn("page_id", warc.page_number("record_id")).collect()}
    got = {r.page_id: tuple(r)[1:] for r in warc.page_report(read).collect()}
    for i, html in enumerate(PAGES):
        data = (html or "").encode()
        same = [k for k, other in enumerate(PAGES) if (other or "") == (html or "")]
        revisit = max(same) != i and len(data) >= least_revisit
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert got[i] == (len(data), digest, "revisit" if revisit else "response", max(same) if revisit else None)
        assert payloads[i] == (None if revisit else data)


def test_archives_are_valid_and_segments_are_needed(spark, pages, tmp_path):
    warc.write_archives(pages, str(tmp_path / "warc"), segment_bytes=1000)
    members = [m for f in Path(tmp_path, "warc").glob("part-*") for m in gzip_members(f.read_bytes())]
    records = [r for m in members for r in warc.parse_records(m)]
    assert len(records) == len(members)
    for headers, _ in records:
        assert {"warc-type", "warc-record-id", "warc-date", "content-length"} <= set(headers)
        assert re.fullmatch(rb"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", headers["warc-date"])
        assert (headers["warc-type"] == b"revisit") == ("warc-profile" in headers) == ("warc-refers-to" in headers)
    digests = {int(h["warc-record-id"].split(b":")[2].rstrip(b">")): h["warc-payload-digest"] for h, _ in records if "warc-payload-digest" in h}
    assert digests == {i: b"sha1:" + base64.b32encode(hashlib.sha1((h or "").encode()).digest()) for i, h in enumerate(PAGES)}
    kinds = {h["warc-type"] for h, _ in records}
    assert kinds == {b"response", b"revisit", b"continuation"} and max(len(b) for _, b in records) == 1000
    rows = warc.read_records(spark, str(tmp_path / "warc"))
    with pytest.raises(Exception, match="incomplete segments"):
        warc.reassembled(rows.where(F.coalesce("segment", F.lit(0)) != 2)).collect()


def test_no_pages(spark, pages, tmp_path):
    warc.write_archives(pages.where("false"), str(tmp_path / "none"))
    assert warc.read_pages(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("pack", [gzip.compress, bytes])
def test_archives_of_other_writers(spark, tmp_path, pack):
    # A made-up archive with record kinds, ids and headers that the writer here does not use.
    page = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\nhello"
    archive = b"".join(pack(b"WARC/1.0\r\nWARC-Record-ID:<urn:uuid:%d>\r\nwarc-type: %s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
        i, kind, len(block), block)) for i, (kind, block) in enumerate([(b"warcinfo", b"a: b"), (b"request", b"GET /"), (b"response", page)]))
    Path(tmp_path, "other.warc").write_bytes(archive)
    [row] = warc.read_pages(spark, str(tmp_path)).collect()
    assert (row.record_id, row.payload, row.refers_to) == ("<urn:uuid:2>", b"hello", None)


def test_archives_are_unpacked_record_by_record():
    # Made-up records whose content does not compress, each a gzip member.
    blocks = [bytes([i]) + random.Random(i).randbytes(50_000) for i in range(200)]
    records = [b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(b), b) for b in blocks]
    archive = b"".join(map(gzip.compress, records))
    tracemalloc.start()
    found = [block[0] for _, block in warc.parse_records(archive + bytes(100))]  # some writers pad files with zeros
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == list(range(200)) and most < len(archive) * 1.2
    assert [block for _, block in warc.parse_records(b"".join(records))] == blocks


@pytest.mark.parametrize("cut", [-3, -40])
def test_a_cut_off_archive_is_refused(cut):
    # A made-up archive, damaged on purpose.
    record = b"WARC/1.1\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    with pytest.raises(EOFError):
        list(warc.parse_records(gzip.compress(record)[:cut]))
    for broken in (record[:-1], record[:20], b"x" + record):
        with pytest.raises(ValueError):
            list(warc.parse_records(broken))
