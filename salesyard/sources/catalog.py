"""Reader of the XML product catalogue.

The catalogue arrives as one row per ``<product>`` element (``element_id``,
``file_name``, ``xml``). Spark's built-in ``from_xml`` parses each element with an
explicit schema, so ids and model numbers stay text (inference would turn ``0012``
into 12) and entities such as ``&amp;`` are decoded. Parsing is a projection: no
shuffle, one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesyard.functions.once import project_once
from salesyard.schemas import CATALOG_ELEMENT
from salesyard.sources.files import below, relative_name

# Keep text exactly as written apart from entity decoding.
_XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}


def parse_product_elements(elements: DataFrame, keep=("element_id",)) -> DataFrame:
    """Every product element as raw text fields, before typing or filtering.

    Columns: product_id, color, model_name, model_number, size, base_price,
    color_adj, size_adj, usd. An absent attribute or element is NULL.
    """
    p = F.from_xml(F.col("xml"), CATALOG_ELEMENT, _XML_OPTIONS).alias("p")
    return _text_fields(project_once(elements, keep, [p]), keep)


def read_catalog_files(spark: SparkSession, folder: str) -> DataFrame:
    """The fields of ``parse_product_elements`` from every ``.xml`` file below a folder, with
    the file's name relative to it."""
    files = spark.read.format("xml").options(rowTag="product", **_XML_OPTIONS, **below("*.xml"))
    elements = files.schema(CATALOG_ELEMENT).load(folder)
    name = relative_name(F.col("_metadata.file_path"), folder).alias("file_name")
    return _text_fields(elements.select(name, F.struct(*CATALOG_ELEMENT.names).alias("p")), ["file_name"])


def _text_fields(elements: DataFrame, keep) -> DataFrame:
    return elements.select(
        *keep,
        F.col("p._product_id").alias("product_id"),
        F.col("p.color").alias("color"),
        F.col("p.model_name").alias("model_name"),
        F.col("p.model_number").alias("model_number"),
        F.col("p.size").alias("size"),
        F.col("p.price._base_price").alias("base_price"),
        F.col("p.price._color_adj").alias("color_adj"),
        F.col("p.price._size_adj").alias("size_adj"),
        F.col("p.price.usd").alias("usd"),
    )
