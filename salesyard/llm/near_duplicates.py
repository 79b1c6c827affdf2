"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

1. Each whole text becomes a set of word shingles with a signature, cut into bands. Texts
   with equal sets form a class, which its least doc_id stands for from here on.
2. Classes that agree in a band may be similar. Linking each with the least one of its
   band gives families: every similar pair lies within one family.
3. Within a family, exact Jaccard similarities of the full sets confirm links. Families
   too large for one task are cut into chunks, and each pair of chunks is a task.
4. Connected components of the confirmed links are the groups of near duplicates.

Texts without words, or null, are linked with nothing, and so are rows without doc_id.
Rows that repeat a doc_id count as one document. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesyard.llm.components import components
from salesyard.llm.minhash import CirculantMinHash, link_sets, rows_per_band, shingle_sets
from salesyard.llm.shared import saved
from salesyard.llm.words import small_batches

CHUNK = 500


def _sign(shingle_words: int, rows: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = CirculantMinHash()
        for batch in small_batches(batches, "text"):
            sets = shingle_sets(batch.column("text"), shingle_words)
            keys = [hashlib.blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None for x in sets]
            bands = [hasher.bands(hasher.signature(x), rows) if len(x) else None for x in sets]
            columns = [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "bands"])

    return sign


def _confirm(shingle_words: int, similarity: float):
    """Rows come sorted by task; each task's texts are linked when all of them are read."""

    def links(ids: list[int], sets: list[np.ndarray]) -> pd.DataFrame:
        found = link_sets(sets, similarity) if len(sets) > 1 else []
        return pd.DataFrame([(ids[a], ids[b]) for a, b in found], columns=["node", "to"], dtype="int64")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, sets = None, [], []
        for batch in small_batches(batches, "text"):
            tasks = zip(batch.column("family").to_pylist(), batch.column("pair").to_pylist())
            for task, doc_id, own in zip(tasks, batch.column("doc_id").to_pylist(), shingle_sets(batch.column("text"), shingle_words)):
                if task != current:
                    yield pa.RecordBatch.from_pandas(links(ids, sets), preserve_index=False)
                    current, ids, sets = task, [], []
                ids.append(doc_id)
                sets.append(own)
        yield pa.RecordBatch.from_pandas(links(ids, sets), preserve_index=False)

    return confirm


def _tasks(members: DataFrame) -> DataFrame:
    """Members with the tasks that compare them: one for a family of up to CHUNK, else one
    for each pair of its chunks."""
    sizes = members.groupBy("family").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"))
    dealt = members.join(sizes, "family").withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("chunks")).cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.col("chunks") - 1), lambda x: x != F.col("own"))
    pairs = F.transform(others, lambda x: F.least(x, "own") * F.col("chunks") + F.greatest(x, "own"))
    return dealt.select("doc_id", "family", F.explode(F.when(F.col("chunks") == 1, F.array(F.lit(0))).otherwise(pairs)).alias("pair"))


def near_duplicates(documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each document: the size of its set, the
    least doc_id of its group, and whether that is its own."""
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, n_shingles long, set_key binary, bands array<long>"
    signed = saved(documents.mapInArrow(_sign(shingle_words, rows_per_band(similarity)), schema), "signatures")

    usable = signed.where("set_key is not null and doc_id is not null")
    classes = saved(usable.groupBy("set_key").agg(F.min("doc_id").alias("node"), F.min("bands").alias("bands")), "classes")
    banded = classes.select("node", F.explode("bands").alias("band"))
    least = banded.groupBy("band").agg(F.min("node").alias("to"), F.count("*").alias("n")).where("n > 1")
    family = components(banded.join(least, "band").select("node", "to"))

    members = family.union(family.select("to", "to").distinct()).toDF("doc_id", "family")
    # The members grow with the corpus, so this join shuffles at every size.
    texts = documents.join(_tasks(members).hint("merge"), "doc_id").repartition("family", "pair").sortWithinPartitions("family", "pair")
    group = components(texts.mapInArrow(_confirm(shingle_words, similarity), "node long, to long"))

    labelled = classes.join(group, "node", "left").select("set_key", F.coalesce("to", "node").alias("component"))
    found = signed.drop("bands").join(labelled, "set_key", "left")
    found = found.withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
