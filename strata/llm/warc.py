"""Web archives (WARC) without repeated payloads, written and read by Spark.

Only short headers are shuffled by payload digest, to find the first page of each group of equal
payloads. That page becomes a ``response`` record; the others become ``revisit`` records that name
it and hold no payload. Spark's text writer makes the archive files, since a WARC record ends
with two line breaks: so any store that Spark writes to will do, and the output committer takes
care of lost tasks.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n"

#: Records in one archive file at most, which bounds what a reading task holds.
ARCHIVE_RECORDS = 5000

_HEX32, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1 digest: 40 hexadecimal digits, ten at a time."""
    digits = F.sha1(payload)
    parts = (F.lpad(F.conv(F.substring(digits, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4))
    return F.translate(F.concat(*parts), _HEX32, _BASE32)


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines, without those whose value is null."""
    return F.concat(*(F.coalesce(F.concat(F.lit(name + ": "), value.cast("string"), F.lit(END)), F.lit("")) for name, value in fields))


def write_archives(pages: DataFrame, path: str, id: str = "page_id", url: str = "url", payload: str = "html", least_bytes: int = 0, date: dt.datetime | None = None) -> None:
    """Writes one record per page to gzip-compressed archives under ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the smallest id is
    the response and the others revisit it; smaller payloads are always responses. A null payload
    is an empty one, and a null url leaves out its header line. Pages without an id come back
    without one and are never revisited. ``date`` is that of the new records (now if not given)."""
    date = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), body.alias("payload"), F.octet_length(body).alias("bytes"), base32_sha1(body.cast("binary")).alias("digest"))
    first = pages.select(F.col(id).alias("id"), F.octet_length(body).alias("bytes"), base32_sha1(body.cast("binary")).alias("digest"))
    first = first.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.min("id").alias("first"))
    revisits = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first")) & (F.col("bytes") >= least_bytes)
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}"), _lines(("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.col("bytes"))), F.lit(END))
    name = lambda x: F.concat(F.lit("<urn:page:"), x.cast("string"), F.lit(">"))
    header = _lines(
        ("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        ("WARC-Record-ID", F.coalesce(name(F.col("id")), F.lit("<urn:page:>"))),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        ("WARC-Date", F.lit(date)),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("WARC-Profile", F.when(F.col("revisit"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("WARC-Refers-To", F.when(F.col("revisit"), name(F.col("first")))),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", F.octet_length("block")),
    )
    (
        rows.join(first, "digest", "left")
        .withColumn("revisit", revisits)
        .withColumn("block", F.concat(http, F.when(F.col("revisit"), "").otherwise(F.col("payload"))))
        .select(F.concat(F.lit(f"WARC/1.1{END}"), header, F.lit(END), F.col("block")).alias("value"))
        .write.option("lineSep", END + END)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", ARCHIVE_RECORDS)
        .text(path)
    )


def parse_records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of an unpacked archive."""
    while line := archive.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := archive.readline()).strip():
            key, _, value = line.decode().partition(":")
            fields[key.strip().lower()] = value.strip()
        yield fields, archive.read(int(fields["content-length"]))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: ``page_id, url, record_type, refers_to, payload_bytes, payload_digest``.

    Length and digest of a response are taken from its payload; a response whose payload does not
    match the digest in its header is refused. Those of a revisit are what its header keeps of
    the full payload."""
    number = re.compile(r"<urn:page:(-?\d+)>")

    def ident(value: str | None) -> int | None:
        found = number.fullmatch(value or "")
        return int(found[1]) if found else None

    types = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, block in parse_records(gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer()))):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = fields["warc-payload-digest"].removeprefix("sha1:")
                    size = int(re.search(rb"(?i)content-length: *(\d+)", http)[1])
                    if fields["warc-type"] == "response":
                        size, found = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                        if found != digest:
                            raise ValueError(f"damaged payload in record {fields['warc-record-id']}")
                    rows.append((ident(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"], ident(fields.get("warc-refers-to")), size, digest))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types.values(), strict=True)], names=list(types))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string")
