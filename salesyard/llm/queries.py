"""The operators applied to a folder of tables, each with its results as columns.

Every function takes the session and the folder, reads `<table>.parquet` there and returns
one row for each row of its table, unless it says otherwise.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesyard.llm import clustering, decontamination, digest_index, fingerprints, language_id, licenses, mixing, near_duplicates, ngram_model, personal_data, toxicity, vector_codes, warc
from salesyard.llm.shared import new_folder, remainder, saved


def _digest(numbers) -> str:
    """SHA-256 of whole numbers, written in decimal and joined by commas."""
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    documents = _read(spark, folder, "documents").select("doc_id", "text")
    digests = saved(digest_index.with_digest(documents).select("doc_id", "_digest"), "digests")
    shards = digest_index.shards_for(digests.count())
    index = saved(digest_index.insert(digest_index.empty_index(digests), digests, shards), "digest-index")
    found = digest_index.resolve(digests, index)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("_digest")).alias("text_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates, on shingles of three words and a
    Jaccard similarity of 0.85."""
    return near_duplicates.near_duplicates(_read(spark, folder, "documents"), shingle_words=3, similarity=0.85)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with how much of it repeats benchmark passages."""
    documents = _read(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.judge(decontamination.find_passages(documents, _read(spark, folder, "benchmark")))
    return found.select(
        "doc_id",
        F.col("_words").alias("n_words"),
        F.col("_hit").alias("n_hit"),
        F.size("_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "_items"), 256).alias("items_sha256"),
        F.col("_contaminated").alias("contaminated"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words that a mix of all sources takes from it."""
    sizes = saved(mixing.count_words(_read(spark, folder, "documents")), "sizes")
    mixed = mixing.mix(sizes)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it was read back from deduplicated archives."""
    archives = new_folder(spark, "archives")
    warc.write_archives(warc.with_originals(_read(spark, folder, "pages")), archives)
    records = warc.resolve_revisits(warc.read_archives(spark, archives, payloads=False))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its predicted language, learned from two thirds of them."""
    documents = _read(spark, folder, "documents").withColumn("held_out", remainder(F.col("doc_id"), 3) == 1)
    model = language_id.train(documents.where("not held_out"))
    found = language_id.identify(documents.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its toxicity, learned from the labels of two thirds of them."""
    documents = _read(spark, folder, "documents").select("doc_id", "text")
    held_out = remainder(F.col("doc_id"), 3) == 1
    labels = _read(spark, folder, "labels").select("doc_id", "toxic").where(~held_out)
    scored = toxicity.score(documents, toxicity.train(documents.where(~held_out), labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of a document that states a known licence."""
    return licenses.find_licenses(_read(spark, folder, "documents"))


def private_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the personal data found in it. Counts and digest cover what
    plain patterns find; `spans` has everything."""
    found = personal_data.find_personal_data(_read(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, personal_data.KINDS),
        F.sha2(personal_data.written(F.col("spans")), 256).alias("base_sha256"),
        personal_data.written(F.concat("spans", "added")).alias("spans"),
    )


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its log10 probability, learned from four fifths of them."""
    documents = _read(spark, folder, "documents").withColumn("held_out", remainder(F.col("doc_id"), 5) == 1)
    scored = ngram_model.score_texts(documents)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding with its cluster, and how far clusters and all vectors spread."""
    found, centroids = clustering.cluster(_read(spark, folder, "embeddings"))
    found = saved(found, "clusters")
    spread = {x["cluster"]: int(x["spread"]) for x in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("spread")).collect()}
    rows = [(c, total, sum(spread.values()), _digest(centroids[c])) for c, total in spread.items()]
    known = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def vector_codes_of_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding with its code of 16 parts, and the error of all with its label."""
    found, codebooks = vector_codes.compress(_read(spark, folder, "embeddings"))
    found = saved(found, "vector-codes")
    by_label = saved(found.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = _digest(x for part in codebooks for entry in part for x in entry)
    found = found.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
    return found.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and its group of fingerprints that differ in up
    to three bits from one to the next."""
    found = fingerprints.similar_fingerprints(_read(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
