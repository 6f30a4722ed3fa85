"""Legacy ARC web archives converted to WARC.

An ARC file opens with a version block that says how later header lines are
laid out: version 1 ends in content type and length, version 2 also carries a
result code, checksum, location, offset and file name. Every record is its
header line and as many bytes as that line declares.

Archives are read by Spark as lines and put together again by their declared
lengths, so a task holds one record at a time. Compressed files (``.gz``), the
usual form, are never split between tasks; plain files must be smaller than
``spark.sql.files.maxPartitionBytes``.

WARC record ids are derived from the record's address, date and key, so a
repeated conversion writes the same archive. Of records with equal payloads of
at least ``REVISIT_BYTES`` bytes, the one with the smallest key is kept as a
response and the others become revisits of it, with their HTTP headers only.
Empty payloads are records like any other. A record cut short raises an error.
An empty archive gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_BYTES = 100
ARC_FIELDS = {
    "1": ("url", "ip", "date", "content_type", "length"),
    "2": ("url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"),
}
_ARC = "version string, url string, ip string, date string, content_type string, head binary, body binary"
_WARC = "headers map<string,string>, head binary, body binary"


def _arc_records(lines: Iterator[bytes]) -> Iterator[tuple]:
    fields = ARC_FIELDS["1"]
    for line in lines:
        if not line.strip():
            continue
        values = line.decode().strip().split(" ")
        start = line.startswith(b"filedesc:")
        named = dict(zip(ARC_FIELDS["1"] if start and len(values) == 5 else ARC_FIELDS["2"] if start else fields, values))
        if "length" not in named:
            raise ValueError(f"not an archive header line: {line[:200]!r}")
        block = _take(lines, int(named["length"]))
        if start:
            fields = ARC_FIELDS[block.split(b" ", 1)[0].decode()]
        version = "2" if fields is ARC_FIELDS["2"] else "1"
        yield version, named["url"], named["ip"], named["date"], named["content_type"], *_split_http(block)


def _warc_records(lines: Iterator[bytes]) -> Iterator[tuple]:
    for line in lines:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a record start: {line[:200]!r}")
        headers = []
        for line in lines:
            if not line.strip():
                break
            name, _, value = line.decode().partition(":")
            headers.append((name.strip().lower(), value.strip()))
        yield headers, *_split_http(_take(lines, int(dict(headers)["content-length"])))


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP headers with their closing blank line, if there are any, and the payload."""
    end = block.find(b"\r\n\r\n") + 4 if block.startswith(b"HTTP/") else 0
    return block[: end if end > 3 else 0], block[end if end > 3 else 0 :]


def _take(lines: Iterator[bytes], size: int) -> bytes:
    """Exactly ``size`` bytes; a record's block ends at a line end."""
    parts, missing = [], size
    while missing > 0:
        line = next(lines, None)
        if line is None:
            raise ValueError(f"the archive ends {missing} bytes before its record does")
        parts.append(line)
        missing -= len(line)
    return b"".join(parts)[:size]


def _read(spark: SparkSession, path: str, parse: Callable, schema: str, kinds: list[pa.DataType]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line.as_py() + b"\n" for batch in batches for line in batch.column(0))
        rows, size = [], 0
        for record in parse(lines):
            rows.append(record)
            size += len(record[-1])
            if size > 8_000_000 or len(rows) >= 5_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    names = [part.split()[0] for part in schema.split(", ")]
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").cast("binary"))
    return lines.mapInArrow(run, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of ARC files, version blocks included (``filedesc:`` addresses)."""
    return _read(spark, path, _arc_records, _ARC, [pa.string()] * 5 + [pa.binary()] * 2)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of WARC files: header fields by lower-case name, HTTP headers and payload."""
    return _read(spark, path, _warc_records, _WARC, [pa.map_(pa.string(), pa.string()), pa.binary(), pa.binary()])


def _uuid(*parts: Column) -> Column:
    """A record id that depends only on the record."""
    digest = F.md5(F.concat_ws("\x1f", *parts).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def arc_to_warc(records: DataFrame, key: Column) -> DataFrame:
    """ARC records as WARC records, one string column ``value`` of whole records.

    ``key`` is a number that orders captures (computed from the columns of
    ``read_arc``; ``head`` holds the HTTP headers); the smallest is the original.
    """
    rows = records.where(~F.col("url").startswith("filedesc:")).withColumn("key", key)
    rows = rows.withColumn("sha", F.sha2("body", 256)).withColumn(
        "when", F.date_format(F.to_timestamp("date", "yyyyMMddHHmmss"), "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    rows = rows.withColumn("record", _uuid(F.col("url"), F.col("date"), F.col("key").cast("string")))
    same = (
        rows.where(F.octet_length("body") >= REVISIT_BYTES).groupBy("sha")
        .agg(F.min(F.struct("key", "record", "url", "when")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    rows = rows.join(same, "sha", "left")
    again = F.col("first").isNotNull() & (F.col("first.record") != F.col("record"))
    web = F.octet_length("head") > 0
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    block = F.concat("head", F.when(~again, F.col("body")).otherwise(F.lit("").cast("binary")))
    earlier = F.concat(
        line("WARC-Refers-To", F.col("first.record")), line("WARC-Refers-To-Target-URI", F.col("first.url")), line("WARC-Refers-To-Date", F.col("first.when")),
        F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"))
    return rows.select(F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(again, "revisit").when(web, "response").otherwise("resource")),
        line("WARC-Record-ID", F.col("record")), line("WARC-Date", F.col("when")), line("WARC-Target-URI", F.col("url")),
        line("WARC-IP-Address", F.col("ip")), line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("sha"))),
        F.when(again, earlier).otherwise(""),
        line("Content-Type", F.when(web, "application/http; msgtype=response").otherwise(F.col("content_type"))),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block.cast("string"), F.lit("\r\n"),
    ).alias("value"))


def write_archive(records: DataFrame, path: str) -> None:
    """Write whole records of column ``value`` as compressed archive files."""
    records.write.option("lineSep", "\r\n").option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(path)


def captures(records: DataFrame) -> DataFrame:
    """What ``read_warc`` found, one row per capture.

    ``record``, ``record_type``, ``url``, ``head``, ``digest`` and
    ``payload_bytes`` of the full payload, and ``refers_to`` (a record id). The
    size of a revisit's payload is the one its HTTP headers declare; the digest
    of every stored payload is computed anew and must equal the declared one.
    """
    field = lambda name: F.col("headers")[name]
    declared = F.regexp_extract(field("warc-payload-digest"), "^sha256:(.*)$", 1)
    again = field("warc-type") == "revisit"
    broken = F.raise_error(F.concat(F.lit("payload differs from its digest: "), field("warc-record-id"))).cast("string")
    length = F.regexp_extract(F.col("head").cast("string"), r"(?i)\r\nContent-Length: *(\d+)", 1).cast("long")
    return records.select(
        field("warc-record-id").alias("record"), field("warc-type").alias("record_type"), field("warc-target-uri").alias("url"),
        F.col("head").cast("string").alias("head"),
        F.when(again | (F.sha2("body", 256) == declared), declared).otherwise(broken).alias("digest"),
        F.when(again, length).otherwise(F.octet_length("body")).cast("long").alias("payload_bytes"),
        field("warc-refers-to").alias("refers_to"),
    )
