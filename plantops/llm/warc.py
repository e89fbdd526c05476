"""Web archives in which a payload that occurs several times is stored once.

Headers are grouped by payload digest to find each payload's original: the record
with the largest id. Every other record with the payload becomes a revisit that
names the original. Records are written as gzip-compressed WARC files by Spark's
text writer, so any file system that Spark reaches will do, and read back as a
stream of lines, so a record's size is the most that is held at a time.

Odd input: a null payload is an empty one and still a record; null ids and urls
are written as such and read back as null. A page without an id revisits one with an
id if there is any with its payload. Repeated ids give one record a row; where the
original's row is repeated, each of its records holds the payload.
Line breaks, spaces and control characters in urls are percent-encoded.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
END = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32(digest: Column) -> Column:
    """A SHA-1 digest, given in hexadecimal digits, in base 32, as archives name payloads."""
    letters = []
    for part in range(8):  # five hexadecimal digits are four letters
        number = F.conv(F.substring(digest, 1 + 5 * part, 5), 16, 10).cast("int")
        letters += [F.substring(F.lit(BASE32), F.shiftright(number, shift).bitwiseAND(31) + 1, F.lit(1))
                    for shift in (15, 10, 5, 0)]
    return F.concat(*letters)


def record_id(page_id: Column) -> Column:
    """A record's name: a UUID whose last 16 digits are the page's id."""
    digits = F.lpad(F.lower(F.hex(page_id)), 16, "0")
    named = F.concat(F.lit("<urn:uuid:00000000-0000-0000-"), F.substring(digits, 1, 4), F.lit("-"),
                     F.substring(digits, 5, 12), F.lit(">"))
    return F.coalesce(named, F.lit("<urn:uuid:ffffffff-0000-0000-0000-000000000000>"))


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``pages`` with ``payload_digest``, ``payload_bytes`` and ``refers_to``, null for originals.

    Payloads below ``min_bytes`` are always stored.
    """
    data = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = pages.withColumns({"_sha1": F.sha1(data), "payload_bytes": F.octet_length(data).cast("long")})
    originals = (hashed.where(F.col("payload_bytes") >= min_bytes).groupBy("_sha1")
                 .agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("_pages"))
                 .where("_pages > 1").drop("_pages"))
    return (hashed.join(originals, "_sha1", "left")
            .withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("refers_to")), F.col("refers_to")))
            .withColumn("payload_digest", base32(F.col("_sha1"))).drop("_sha1"))


def write_archives(resolved: DataFrame, path: str, written_at: dt.datetime | None = None) -> None:
    """Write every row of ``resolve_revisits`` as a record with fresh headers."""
    date = (written_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    html, revisit = F.coalesce("html", F.lit("")), F.col("refers_to").isNotNull()
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(END))
    escaped = F.col("url")
    for code in (*range(33), 127):
        escaped = F.replace(escaped, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    url = F.when(F.col("url").rlike(r"[\x00-\x20\x7F]"), escaped).otherwise(F.col("url"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit(END + END))
    block = F.when(revisit, http).otherwise(F.concat(http, html))
    header = F.concat(
        F.lit(f"WARC/1.1{END}"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_id(F.col("page_id"))),
        F.coalesce(line("WARC-Target-URI", url), F.lit("")),
        line("WARC-Date", F.lit(date)),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(PROFILE)),
                                 line("WARC-Refers-To", record_id(F.col("refers_to"))))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")))
    # The writer ends each row with the two line breaks that end a record.
    (resolved.select(F.concat(header, F.lit(END), block).alias("value"))
     .write.option("lineSep", END + END).option("compression", "gzip").text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, url, record_type, payload_digest, refers_to, payload`` of every record.

    A revisit's ``payload`` is null.
    """
    schema = ("page_id long, url string, record_type string, payload_digest string, refers_to long, payload binary")
    names = [part.split()[0] for part in schema.split(", ")]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _parse(value.as_buffer().to_pybytes() + b"\n" for batch in batches
                       for value in batch.column(0).cast(pa.large_binary()))
        rows, held = [], 0
        for row in found:
            rows.append(row)
            held += len(row["payload"] or b"")
            if held > 4 << 20 or len(rows) == 1000:
                yield _batch(rows, names)
                rows, held = [], 0
        if rows:
            yield _batch(rows, names)

    # A compressed file is never split, so a task sees whole files line by line.
    return spark.read.option("lineSep", "\n").text(path).mapInArrow(records, schema)


def _batch(rows: list[dict], names: list[str]) -> pa.RecordBatch:
    kinds = {"page_id": pa.int64(), "refers_to": pa.int64(), "payload": pa.binary()}
    return pa.RecordBatch.from_arrays(
        [pa.array([row[name] for row in rows], kinds.get(name, pa.string())) for name in names], names)


def _parse(lines: Iterator[bytes]) -> Iterator[dict]:
    for line in lines:
        if line != b"WARC/1.1\r\n":
            continue  # the empty lines after a record
        fields = _fields(lines)
        length, parts = int(fields["content-length"]), []
        while length > 0:
            parts.append(next(lines))
            length -= len(parts[-1])
        block = b"".join(parts)
        if length < 0:  # the block's last line runs on into the record's end
            block = block[:length]
        revisit = fields["warc-type"] == "revisit"
        yield {"page_id": _page(fields["warc-record-id"]), "url": fields.get("warc-target-uri"),
               "record_type": fields["warc-type"], "payload_digest": fields["warc-payload-digest"].partition(":")[2],
               "refers_to": _page(fields.get("warc-refers-to")),
               "payload": None if revisit else block.partition(b"\r\n\r\n")[2]}


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    fields = {}
    for line in lines:
        name, _, value = line.decode().rstrip(END).partition(": ")
        if not name:
            break
        fields[name.lower()] = value
    return fields


def _page(name: str | None) -> int | None:
    digits = re.findall("[0-9a-f]+", (name or "").removeprefix("<urn:uuid:"))
    if len(digits) != 5 or digits[0] == "f" * 8:
        return None
    number = int(digits[3] + digits[4], 16)
    return number - (1 << 64) if number >> 63 else number
