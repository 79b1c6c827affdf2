"""Turn a table of documents into a training mix, one stage after another.

Each stage takes (spark, docs, folder), where the folder holds the benchmark table, and
returns the documents it keeps with their columns. `run` writes each stage's result and
reads it for the next one, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesyard.llm import decontamination, digest_index, language_id, mixing
from salesyard.llm.near_duplicates import near_duplicates
from salesyard.llm.shared import saved


def _column(name: str):
    """A column by its exact name, whatever characters that holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def _packed(docs: DataFrame) -> DataFrame:
    """doc_id and text, with all other columns in `rest`, where no name can clash."""
    return docs.select("doc_id", "text", F.struct(F.lit(True).alias(" "), *[_column(x) for x in docs.columns if x not in ("doc_id", "text")]).alias("rest"))


def _unpacked(packed: DataFrame, docs: DataFrame, *more) -> DataFrame:
    """The columns of `docs` again, in their order."""
    return packed.select(*[F.col(x) if x in ("doc_id", "text") else F.col("rest").getField(x).alias(x) for x in docs.columns], *more)


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told: null texts and texts without letters go."""
    found = language_id.identify(_packed(docs), language_id.train(docs))
    return _unpacked(found.where(F.col("lang_pred") != language_id.UNDETERMINED), docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with equal texts, upper case A-Z aside, the one with the largest doc_id."""
    digests = saved(digest_index.with_digest(docs.select("doc_id", "text")).select("doc_id", "_digest"), "digests")
    shards = digest_index.shards_for(digests.count())
    index = saved(digest_index.insert(digest_index.empty_index(digests), digests, shards), "digest-index")
    found = digest_index.resolve(digest_index.with_digest(_packed(docs)), index)
    return _unpacked(found.where("kept").dropDuplicates(["_digest", "doc_id"]), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares at least 80% of its five-word shingles."""
    copies = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*map(_column, docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than 5% of the words repeat benchmark passages."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontamination.judge(decontamination.find_passages(_packed(docs), benchmark))
    return _unpacked(found.where("not _contaminated"), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the mix, with how many times each is taken in `times_taken`."""
    sizes = saved(mixing.count_words(docs), "sizes")
    taken = mixing.mix(sizes).where("copies > 0").groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("copies"))
    name = "times_taken"
    while name in docs.columns:
        name = f"_{name}"
    mixed = _packed(docs).join(taken, F.col("doc_id").eqNullSafe(F.col("taken_id")))
    return _unpacked(mixed, docs, F.col("copies").alias(name))


STAGES = [
    ("language identification", keep_identified),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
