"""The JSON order feed: one document per delivered file.

A feed is a table of delivered files, ``(file_name, arrived_at, payload)``: the
landing process appends one row per file it receives, in files of its own. The
same table is read in batch (``read_feed``) or as a stream (``stream_feed``), and
``parse_documents`` turns payloads into documents for both, with the explicit
``FEED_DOCUMENT`` schema. A payload that is not a JSON object is kept with
``valid = false`` so that callers can set it aside instead of failing.

``stream_feed_json_files`` is the variant for a folder of raw ``.json`` files, where
the arrival time is the file's modification time.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesyard.functions.once import project_once
from salesyard.schemas import FEED_ADDRESS, FEED_DOCUMENT, FEED_FILES, FEED_PRODUCT

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Files older than this, counted from the newest one seen, are skipped; a backfill may be
# decades older than today's files.
_MAX_FILE_AGE = "36500d"


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Batch scan of a feed table."""
    return spark.read.schema(FEED_FILES).parquet(path)


def _listing_session(spark: SparkSession) -> SparkSession:
    """A session with the same settings that lists a micro-batch's files in few tasks.

    Spark looks up every file of a micro-batch anew, by default in a task of its own each.
    """
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if own.conf.isModifiable(key):
            own.conf.set(key, value)
    own.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", spark.sparkContext.defaultParallelism)
    return own


def stream_feed(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """Watch a feed table's folder; each micro-batch takes at most ``files_per_trigger`` files."""
    return (
        _listing_session(spark).readStream.schema(FEED_FILES)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("maxFileAge", _MAX_FILE_AGE)
        .parquet(path)
    )


def name_below(folder: str, file_path: Column) -> Column:
    """A file's name relative to a folder it lies in, from its path as Spark reports it."""
    root = re.sub(r"^[a-z][a-z0-9]*:(//[^/]*)?", "", folder).rstrip("/") + "/"
    path = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    return F.substring(path, F.instr(path, root) + len(root), F.length(path))


def stream_feed_json_files(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """Watch a folder of raw JSON documents, one per file, as a feed. Files in subfolders
    count; ``file_name`` is relative to the folder."""
    raw = (
        _listing_session(spark).readStream.format("text")
        .option("wholetext", "true")
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("maxFileAge", _MAX_FILE_AGE)
        .option("recursiveFileLookup", "true")
        .load(path)
    )
    return raw.select(
        name_below(path, F.col("_metadata.file_path")).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("payload"),
    )


def parse_documents(feed: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed document) and ``valid`` (payload is one JSON object).

    A payload is valid when, put between a bracket and a mark of its own, it gives a JSON
    array of one object and that mark: the parser stops after the first complete value, so
    a payload that ends its array early loses the mark. The address
    and the products are read as text first and parsed on their own, so that an odd value
    there leaves the rest of the document intact: it becomes NULL, and so do the fields of
    a product that is not an object. Each payload is parsed once, even when later filters
    test many of its fields.
    """
    mark = F.xxhash64("payload").cast("string")
    wrapped = F.from_json(F.concat(F.lit("["), "payload", F.lit(","), mark, F.lit("]")), "array<string>", _STRICT)
    text = F.from_json("payload", FEED_DOCUMENT, _STRICT)
    parsed = project_once(feed, feed.columns, [wrapped.alias("_parts"), text.alias("_text")])
    single = (F.size("_parts") == 2) & F.get("_parts", F.lit(0)).startswith("{") & (F.get("_parts", F.lit(1)) == mark)
    items = F.from_json("_text.products", "array<string>")
    doc = F.struct(
        *[F.col(f"_text.{f.name}") for f in FEED_DOCUMENT.fields if f.name not in ("shippingAddress", "products")],
        F.from_json("_text.shippingAddress", FEED_ADDRESS).alias("shippingAddress"),
        F.transform(items, lambda x: F.from_json(x, FEED_PRODUCT)).alias("products"),
    )
    return project_once(parsed, feed.columns, [doc.alias("doc"), F.coalesce(single, F.lit(False)).alias("valid")])


def valid_documents(feed: DataFrame) -> DataFrame:
    """Only the files whose payload parsed as a JSON object."""
    return parse_documents(feed).filter("valid")


def read_order_json(feed: DataFrame) -> DataFrame:
    """Top-level fields of every feed file, as used to fix the stream's schema.

    For valid files the ids and ``submittedAt`` as text and the length of
    ``products`` (NULL when absent, null or not an array); all NULL for invalid files.
    """
    docs = parse_documents(feed)
    v = F.col("valid")
    products = F.col("doc.products")
    products_len = F.when(products.isNotNull(), F.size(products))
    return docs.select(
        "file_name",
        v.alias("valid"),
        F.when(v, F.col("doc.orderId")).alias("order_id"),
        F.when(v, F.col("doc.customerID")).alias("customer_id"),
        F.when(v, F.col("doc.salesRepId")).alias("sales_rep_id"),
        F.when(v, F.col("doc.submittedAt")).alias("submitted_text"),
        F.when(v, products_len).cast("int").alias("product_count"),
    )
