"""Write web pages as WARC archives and read archives back.

The writer frames each page as an HTTP response in chunked transfer coding and
splits long ones into a first record and continuation records.  A page whose
payload another page already holds is written as a revisit without the payload.
The reader groups continuation records by the record they continue, puts them in
segment order, checks the total length and decodes the chunks.

Each record is a gzip member of its own, so readers can seek to any record.  Archives
are written and read by Spark's own sources, so any store that Spark reaches will do;
Spark also names the files, which end in ``.txt`` though they hold gzipped records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.components import stored
from footfall.llm.textarrays import pieces

END = "\r\n"
_HEADER = re.compile(rb"([^:\r\n]+):[ \t]*([^\r\n]*)")
_RECORD = "record_id string, record_type string, refers_to string, origin string, segment int, total long, block binary"
_HEX_OR_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE_32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
PAGE_ID = r"^<urn:page:(-?\d+)>$"     # the record ids that the writer gives to pages
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 in base32: every five hexadecimal digits make four."""
    groups = [F.lpad(F.conv(F.substring(F.sha1(data), at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*groups), _HEX_OR_32, _BASE_32)


def chunked(payload: Column, chunk_bytes: int) -> Column:
    """The payload in chunked transfer coding: each chunk after its length, then an empty one."""
    starts = F.when(F.octet_length(payload) > 0, F.sequence(
        F.lit(1), F.greatest(F.octet_length(payload), F.lit(1)), F.lit(chunk_bytes))).otherwise(F.array().cast("array<int>"))
    chunks = F.transform(starts, lambda at: F.substring(payload, at, F.lit(chunk_bytes)))
    framed = F.transform(chunks, lambda c: F.concat(
        F.lower(F.hex(F.octet_length(c))).cast("binary"), F.lit(END).cast("binary"), c, F.lit(END).cast("binary")))
    return F.concat(F.array_join(framed.cast("array<string>"), ""), F.lit(f"0{END}{END}")).cast("binary")


def page_records(pages: DataFrame, least_revisit: int) -> DataFrame:
    """``page_id, url, payload`` with ``refers_to``: the largest page with the same payload, if another."""
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"),
                        F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    digests = rows.select("page_id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size"))
    groups = digests.where(F.col("size") >= least_revisit).groupBy("digest", "size").agg(
        F.max("page_id").alias("latest"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    revisits = digests.join(groups, ["digest", "size"]).where("page_id <> latest").select(
        "page_id", F.col("latest").alias("refers_to"))
    return rows.join(revisits, "page_id", "left")


def gzipped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record as a gzip member without its last byte.

    That byte is the highest of the record's length, zero below 16 MB, and Spark
    writes it as the end of the line.
    """
    for batch in batches:
        members = [gzip.compress(record, compresslevel=1, mtime=0)[:-1] for record in batch["value"].to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["value"])


def write_archives(pages: DataFrame, folder: str, segment_bytes: int = 1 << 15, chunk_bytes: int = 1 << 13,
                   records_per_file: int = 2_000, least_revisit: int = 0, date: datetime | None = None) -> None:
    """Write a record per page, and continuation records for long ones, as gzipped WARC files.

    Takes ``page_id`` (unique), ``url`` and ``html``; null counts as empty and
    other columns are ignored.  Of pages with equal payloads of at least
    ``least_revisit`` bytes the one with the largest id holds the payload and
    the others refer to it.  No record has over ``segment_bytes`` of content (at
    most 8 MB), so files stay small enough to be read whole.  ``date`` is when the
    pages were fetched, now by default.
    """
    if segment_bytes > 1 << 23:
        raise ValueError("segment_bytes is over 8 MB")
    date = (date or datetime.now(timezone.utc)).astimezone(timezone.utc)
    revisit = F.col("refers_to").isNotNull()
    status = F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}").cast("binary")
    body = F.concat(status, F.lit(f"Transfer-Encoding: chunked{END}{END}").cast("binary"), chunked(F.col("payload"), chunk_bytes))
    blocks = page_records(pages, least_revisit).select(
        "page_id", "url", "refers_to", base32_sha1(F.col("payload")).alias("digest"), F.when(revisit, F.concat(status, F.lit(END).cast("binary"))).otherwise(body).alias("block"))
    total = F.octet_length("block")
    parts = blocks.select("page_id", "url", "refers_to", "digest", total.alias("total"), F.posexplode(F.transform(
        F.sequence(F.lit(1), total, F.lit(segment_bytes)),
        lambda at: F.substring("block", at, F.lit(segment_bytes)))).alias("at", "content"))
    segment, split = F.col("at") + 1, F.col("total") > segment_bytes
    last = F.col("at") == F.floor((F.col("total") - 1) / segment_bytes)

    def line(name: str, value: Column, when: Column) -> Column:
        return F.when(when, F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(END))).otherwise("")

    def record(number: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), number.cast("string"), F.lit(">"))

    page = F.col("page_id")
    name = F.when(F.col("at") > 0, F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(":"), segment.cast("string"), F.lit(">"))
                  ).otherwise(record(page))
    kind = F.when(F.col("at") > 0, "continuation").when(revisit, "revisit").otherwise("response")
    head = F.concat(
        F.lit(f"WARC/1.1{END}"), line("WARC-Type", kind, F.lit(True)), line("WARC-Record-ID", name, F.lit(True)),
        F.lit(f"WARC-Date: {date:%Y-%m-%dT%H:%M:%SZ}{END}"),
        line("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20"), F.col("url") != ""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"), F.col("at") == 0),
        line("WARC-Profile", F.lit(SAME_PAYLOAD), revisit),
        line("WARC-Refers-To", record(F.col("refers_to")), revisit),
        line("WARC-Segment-Number", segment, split),
        line("WARC-Segment-Origin-ID", record(page), F.col("at") > 0),
        line("WARC-Segment-Total-Length", F.col("total"), split & last),
        F.lit(f"Content-Type: application/http; msgtype=response{END}"),
        line("Content-Length", F.octet_length("content"), F.lit(True)), F.lit(END))
    text = F.concat(head.cast("binary"), F.col("content"), F.lit(END + END).cast("binary"))
    (parts.select(text.alias("value")).mapInArrow(gzipped, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_file).text(folder))


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, bytes], bytes]]:
    """Headers and content of each record of an archive, gzipped or not.

    Records are unpacked one at a time, as they are asked for.  Unpacking all at once with
    ``gzip.decompress`` would copy the rest of the archive for every member.
    """
    file = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        file = gzip.open(file)
    while head := file.readline():
        if not head.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at byte {file.tell() - len(head)}")
        while not head.endswith(b"\r\n\r\n"):
            line = file.readline()
            if not line:
                raise ValueError("the last record's headers do not end")
            head += line
        headers = {k.lower().decode(): v for k, v in _HEADER.findall(head, head.index(b"\r\n"))}
        content = file.read(int(headers["content-length"]))
        if file.read(4) != b"\r\n\r\n":
            raise ValueError(f"a record does not end before byte {file.tell()}")
        yield headers, content


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in ``folder``, of any kind, continuation records included."""
    def text(value: bytes | None) -> str | None:
        return None if value is None else value.decode().strip()

    def number(value: bytes | None) -> int | None:
        return None if value is None else int(value)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["content"]:
                records = parse_records(archive.as_py())
                while rows := [(text(h["warc-record-id"]), text(h["warc-type"]), text(h.get("warc-refers-to")),
                                text(h.get("warc-segment-origin-id")), number(h.get("warc-segment-number")),
                                number(h.get("warc-segment-total-length")), block)
                               for h, block in islice(records, 500)]:
                    yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                        zip(*rows), (pa.string(),) * 4 + (pa.int32(), pa.int64(), pa.binary()))],
                        ["record_id", "record_type", "refers_to", "origin", "segment", "total", "block"])

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(parse, _RECORD)


def unchunked(body: bytes) -> bytes:
    """Decode chunked transfer coding."""
    at, out = 0, []
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


def payload_of(block: bytes) -> bytes:
    """The payload of an HTTP response."""
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def reassembled(records: DataFrame) -> DataFrame:
    """One row per record, with the content of its continuation records put together in segment order."""
    segments = records.where(F.col("segment").isNotNull()).groupBy(F.coalesce("origin", "record_id").alias("record_id")).agg(
        F.min(F.struct("segment", "record_type", "refers_to")).alias("first"), F.max("total").alias("total"),
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"))
    block = F.array_join(F.col("parts.block").cast("array<string>"), "").cast("binary")
    complete = (F.octet_length("block") == F.col("total")) & (F.col("last") == F.col("found"))
    whole = segments.select(
        "record_id", "first.record_type", "first.refers_to", "total", block.alias("block"), F.size("parts").alias("found"),
        F.element_at("parts", -1)["segment"].alias("last")).withColumn("block", F.when(complete, F.col("block")).otherwise(
            F.raise_error(F.concat(F.lit("incomplete segments of record "), "record_id"))))
    columns = ["record_id", "record_type", "refers_to", "block"]
    return records.where(F.col("segment").isNull()).select(*columns).union(whole.select(*columns))


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The archived pages: ``record_id, record_type, refers_to, payload, payload_digest``.

    These are the responses and revisits; requests and other records are left out.
    Split records are put together first; one with a missing segment or a wrong
    total length raises an error.  A revisit has no payload or digest of its own.
    ``payload_digest`` is the SHA-1 in base32.  Archives without records give no rows.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "block"):
            payloads = [None if kind == "revisit" else payload_of(block)
                        for kind, block in zip(batch["record_type"].to_pylist(), batch["block"].to_pylist())]
            digests = [None if p is None else base64.b32encode(hashlib.sha1(p).digest()).decode() for p in payloads]
            yield pa.RecordBatch.from_arrays(
                [batch["record_id"], batch["record_type"], batch["refers_to"],
                 pa.array(payloads, pa.binary()), pa.array(digests, pa.string())],
                ["record_id", "record_type", "refers_to", "payload", "payload_digest"])

    return reassembled(read_records(spark, folder)).where(F.col("record_type").isin("response", "revisit")).mapInArrow(
        decode, "record_id string, record_type string, refers_to string, payload binary, payload_digest string")


def page_number(record_id: str) -> Column:
    """The ``page_id`` in a record id that the writer made."""
    return F.regexp_extract(record_id, PAGE_ID, 1).try_cast("long")


def page_report(pages: DataFrame) -> DataFrame:
    """Length, digest and kind of every page written; a revisit takes the first two from the page it refers to."""
    rows = stored(pages.select(page_number("record_id").alias("page_id"), "record_type", page_number("refers_to").alias("refers_to"), F.octet_length("payload").cast("long").alias("payload_bytes"),
                               "payload_digest"), "page_report")
    held = rows.where("record_type = 'response'")
    seen = rows.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to").join(
        held.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest"), "refers_to", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return held.select(*columns).union(seen.select(*columns))
