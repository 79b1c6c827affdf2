"""Write pages as deduplicated WARC archives and read archives back.

Pages with equal payloads share one response record; the others become revisit records
that refer to it. Only payload digests decide this: they are grouped with their largest
page_id, and every page is joined with the group of its digest. All records get fresh
headers. Payloads shorter than `MIN_BYTES` are always stored in full.

Null html is an empty payload. Rows that repeat a page_id are written as they come. An
empty table gives an archive without records. Line breaks in a URL become spaces, because
a header ends at one.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

MIN_BYTES = 1000
#: Archives are read a file at a time, so their size is bounded, single longer pages apart.
FILE_BYTES = 64 << 20

_BREAK = "\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = f"HTTP/1.1 200 OK{_BREAK}Content-Type: text/html; charset=utf-8{_BREAK}{_BREAK}"
_ID = "urn:page:"

RECORDS = pa.schema({
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload_digest": pa.string(),
    "payload_bytes": pa.int64(),
    "payload": pa.binary(),
})


def with_originals(pages: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Pages with `payload`, its length and digest, and `refers_to`: the page whose
    response stands for an equal payload, or NULL for pages that keep their own."""
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce("html", F.lit("")).alias("payload"))
    pages = pages.withColumns({"payload_digest": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("long")})
    groups = pages.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
    originals = groups.agg(F.max("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    joined = pages.join(originals, "payload_digest", "left")
    return joined.withColumn("refers_to", F.when(F.col("original") != F.col("page_id"), F.col("original"))).drop("original")


def _record():
    """The text of one record, without the blank lines that end it."""
    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, F.lit(_HTTP)).otherwise(F.concat(F.lit(_HTTP), "payload"))
    urn = lambda c: F.concat(F.lit(f"<{_ID}"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": urn("page_id"),
        "WARC-Date": F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": F.translate("url", _BREAK, "  "),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "payload_digest"),
        "WARC-Refers-To": F.when(revisit, urn("refers_to")),
        "WARC-Profile": F.when(revisit, _PROFILE),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    return F.concat(F.concat_ws(_BREAK, F.lit("WARC/1.1"), *lines), F.lit(_BREAK * 2), block)


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write the pages given by `with_originals` as gzipped WARC files."""
    longest = pages.agg(F.max("payload_bytes")).first()[0] or 0
    per_file = max(1, FILE_BYTES // (longest + 2000))
    writer = pages.select(_record().alias("value")).write.option("lineSep", _BREAK * 2).option("compression", "gzip")
    writer.option("maxRecordsPerFile", per_file).text(folder)


def _unzip(data: bytes) -> bytes:
    parts = []
    while data:
        member = zlib.decompressobj(31)
        parts.append(member.decompress(data))
        data = member.unused_data
    return b"".join(parts)


def _page_id(urn: str) -> int | None:
    number = urn.removeprefix(f"<{_ID}").removesuffix(">")
    return int(number) if number else None


def parse_records(data: bytes) -> Iterator[tuple]:
    """The records of one archive, found by their stated lengths."""
    at = 0
    while at < len(data):
        head = data.index(b"\r\n\r\n", at)
        lines = data[at:head].decode().split(_BREAK)[1:]
        fields = dict(x.split(": ", 1) for x in lines)
        end = head + 4 + int(fields["Content-Length"])
        kind, refers_to = fields["WARC-Type"], fields.get("WARC-Refers-To")
        payload = data[data.index(b"\r\n\r\n", head + 4) + 4 : end] if kind == "response" else None
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:") if payload is None else hashlib.sha1(payload).hexdigest()
        yield _page_id(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), kind, refers_to and _page_id(refers_to), digest, None if payload is None else len(payload), payload
        at = end + 4


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in a folder. Digests and lengths of responses are those
    of the payload that was read. Without `payloads`, that column is NULL."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_batch = lambda rows: pa.RecordBatch.from_pylist([dict(zip(RECORDS.names, x)) for x in rows], RECORDS)
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for record in parse_records(_unzip(content.as_py())):
                    size += record[5] or 0
                    rows.append(record if payloads else (*record[:-1], None))
                    if size > 8 << 20:
                        yield to_batch(rows)
                        rows, size = [], 0
                yield to_batch(rows)

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(read, from_arrow_schema(RECORDS))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Records where revisits carry the payload length of the response they refer to."""
    responses = records.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to"), "payload_digest")
    lengths = responses.agg(F.max("payload_bytes").alias("original_bytes"))
    joined = records.join(lengths, ["refers_to", "payload_digest"], "left")
    return joined.withColumn("payload_bytes", F.coalesce("payload_bytes", "original_bytes")).drop("original_bytes")
