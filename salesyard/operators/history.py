"""Sales-rep history (type-2 slowly changing dimension) and rep identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesyard.functions import digits_to_int, epoch_text_to_timestamp, ssn_to_long
from salesyard.sources.tables import Warehouse

# What makes a new version of a rep. The SSN is compared cleaned, so its format alone
# makes no new version.
VERSION_COLUMNS = (
    "sales_rep_first_name",
    "sales_rep_last_name",
    "sales_rep_address",
    "sales_rep_city",
    "sales_rep_state",
    "sales_rep_zip",
    "sales_rep_ssn",
)


def dated_records(landed: DataFrame) -> DataFrame:
    """(sales_rep_id, version, submitted) of every landed row with a rep and a time."""
    typed = landed.filter(F.col("sales_rep_id").isNotNull()).select(
        "sales_rep_id",
        "sales_rep_first_name",
        "sales_rep_last_name",
        "sales_rep_address",
        "sales_rep_city",
        "sales_rep_state",
        digits_to_int(F.col("sales_rep_zip")).alias("sales_rep_zip"),
        ssn_to_long(F.col("sales_rep_ssn")).alias("sales_rep_ssn"),
        epoch_text_to_timestamp(F.col("submitted_at")).alias("submitted"),
    )
    return typed.filter(F.col("submitted").isNotNull())


def rep_versions(landed: DataFrame) -> DataFrame:
    """(sales_rep_id, version, valid_from) with each version's earliest submission time."""
    return dated_records(landed).groupBy("sales_rep_id", *VERSION_COLUMNS).agg(F.min("submitted").alias("valid_from"))


def close_versions(versions: DataFrame) -> DataFrame:
    """Order each rep's versions by valid_from (ties by version values) and chain them.

    ``valid_to`` is the next version's ``valid_from``; only the last is current. The
    window runs over one row per version, so even the busiest rep is a handful of rows.
    """
    w = Window.partitionBy("sales_rep_id").orderBy("valid_from", *VERSION_COLUMNS)
    nxt = F.lead("valid_from").over(w)
    last = F.row_number().over(w) == F.count(F.lit(1)).over(Window.partitionBy("sales_rep_id"))
    return versions.select(
        "sales_rep_id",
        *VERSION_COLUMNS,
        "valid_from",
        nxt.alias("valid_to"),
        last.alias("is_current"),
    )


def rep_history(landed: DataFrame) -> DataFrame:
    """The full history of every rep from landed rows, in one pass."""
    return close_versions(rep_versions(landed))


def rep_periods(landed: DataFrame) -> DataFrame:
    """What each rep's records said over time: (sales_rep_id, version, valid_from, valid_to).

    Unlike in the history, a version that recurs gets a period each time. Changes are
    first found within each day and then between what the days leave, so a rep with very
    many orders is never sorted as a whole. Of versions submitted in the same second, the
    last in the order of their values counts.
    """
    version = F.struct(*VERSION_COLUMNS)
    times = dated_records(landed).groupBy("sales_rep_id", "submitted").agg(F.max(version).alias("version"))
    times = times.withColumn("day", F.floor(F.unix_seconds("submitted") / 86400))
    for within in (["sales_rep_id", "day"], ["sales_rep_id"]):
        before = F.lag("version").over(Window.partitionBy(*within).orderBy("submitted"))
        times = times.withColumn("before", before).filter(~F.col("version").eqNullSafe(F.col("before")))
    until = F.lead("submitted").over(Window.partitionBy("sales_rep_id").orderBy("submitted"))
    return times.select("sales_rep_id", "version.*", F.col("submitted").alias("valid_from"), until.alias("valid_to"))


HISTORY_COLUMNS = (
    "sales_rep_id",
    "sales_rep_first_name",
    "sales_rep_last_name",
    "sales_rep_address",
    "sales_rep_city",
    "sales_rep_state",
    "sales_rep_zip",
    "sales_rep_ssn",
    "valid_from",
    "valid_to",
    "is_current",
)


class RepHistoryTable:
    """The stored ``sales_rep_scd`` table, merged one export at a time.

    A merge keeps each (rep, version) once with its earliest ``valid_from`` over the old
    table and the new rows, then re-chains the versions: an open version is closed by a
    newer one and the newer becomes current. The result depends only on the set of
    rows merged, so loading year by year equals loading at once, and merging the same
    export again changes nothing. Each merge adds a new edition of the history beside the
    earlier ones, and the latest edition counts, so a merge that stops halfway loses nothing.
    """

    NAME = "sales_rep_scd"
    EDITION = "edition"

    def __init__(self, warehouse: Warehouse):
        self.wh = warehouse

    def merge(self, landed: DataFrame) -> None:
        incoming = rep_versions(landed)
        if not self.wh.exists(self.NAME):
            first = close_versions(incoming).withColumn(self.EDITION, F.lit(0))
            self.wh.save(first, self.NAME, (self.EDITION,))
            return
        old = self.rows().select("sales_rep_id", *VERSION_COLUMNS, "valid_from")
        merged = (
            old.unionByName(incoming)
            .groupBy("sales_rep_id", *VERSION_COLUMNS)
            .agg(F.min("valid_from").alias("valid_from"))
        )
        edition = F.lit(self.latest_edition() + 1)
        self.wh.replace_partitions(close_versions(merged).withColumn(self.EDITION, edition), self.NAME)

    def latest_edition(self) -> int:
        """The number of the edition that counts; 0 for a table without rows."""
        return self.wh.table(self.NAME).agg(F.coalesce(F.max(self.EDITION), F.lit(0))).first()[0]

    def rows(self) -> DataFrame:
        return self.wh.table(self.NAME).filter(F.col(self.EDITION) == self.latest_edition()).select(*HISTORY_COLUMNS)


def resolve_rep_identities(reps: DataFrame) -> DataFrame:
    """Group rep records linked by a shared rep id or cleaned SSN (connected components).

    The records form a bipartite graph of id nodes and SSN nodes. Each round passes
    the smallest id label from ids to their SSNs and back, as two aggregations with
    map-side combine, so an SSN shared by many ids is reduced before the shuffle; no
    pairs within a group are ever listed. The records are read once and stored as their
    distinct (id, SSN) pairs with counts. Rounds stop when no label changes (at most
    the graph's diameter); labels are checkpointed each round to cut the lineage.

    One row per distinct non-NULL sales_rep_id: entity_id (smallest id of its group),
    group_ids and group_records.
    """
    counted = reps.groupBy("sales_rep_id", "sales_rep_ssn").agg(F.count(F.lit(1)).alias("records"))
    records = counted.checkpoint(eager=True)
    edges = records.filter(F.col("sales_rep_id").isNotNull() & F.col("sales_rep_ssn").isNotNull()).drop("records")
    labels = (
        records.filter(F.col("sales_rep_id").isNotNull())
        .select("sales_rep_id")
        .distinct()
        .withColumn("label", F.col("sales_rep_id"))
        .checkpoint(eager=True)
    )
    ssn_labels = None
    while True:
        ssn_labels = edges.join(labels, "sales_rep_id").groupBy("sales_rep_ssn").agg(F.min("label").alias("label"))
        offered = edges.join(ssn_labels, "sales_rep_ssn").select("sales_rep_id", "label")
        updated = (
            labels.unionByName(offered).groupBy("sales_rep_id").agg(F.min("label").alias("label")).checkpoint(eager=True)
        )
        changed = updated.join(labels.withColumnRenamed("label", "old"), "sales_rep_id").filter(
            F.col("label") != F.col("old")
        )
        done = changed.isEmpty()
        labels = updated
        if done:
            break
    ssn_labels = edges.join(labels, "sales_rep_id").groupBy("sales_rep_ssn").agg(F.min("label").alias("ssn_label"))
    by_id = records.join(labels, "sales_rep_id", "left")
    by_ssn = by_id.join(ssn_labels, "sales_rep_ssn", "left")
    record_labels = by_ssn.select(F.coalesce("label", "ssn_label").alias("entity_id"), "records")
    group_records = record_labels.filter(F.col("entity_id").isNotNull()).groupBy("entity_id").agg(
        F.sum("records").alias("group_records")
    )
    group_ids = labels.groupBy(F.col("label").alias("entity_id")).agg(F.count(F.lit(1)).alias("group_ids"))
    return (
        labels.withColumnRenamed("label", "entity_id")
        .join(group_ids, "entity_id")
        .join(group_records, "entity_id")
        .select("sales_rep_id", "entity_id", "group_ids", "group_records")
    )
