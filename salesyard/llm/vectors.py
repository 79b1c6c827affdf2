"""What operators on embeddings share: vectors as whole numbers, and exact sums of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Whole components are held within this size, so that squared distances of vectors with up
#: to 128 components fit into 64 bits.
LARGEST = 1 << 27


def whole_numbers(vector: Column, scale: int, size: int) -> Column:
    """floor(scale * x) of each component, or NULL for vectors that are null, have another
    size or hold a component that is null or not finite."""
    usable = (F.size(vector) == size) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(vector, lambda x: F.least(F.greatest(x.cast("double") * scale, F.lit(-float(LARGEST))), F.lit(float(LARGEST))))
    return F.when(usable, F.transform(scaled, lambda x: F.floor(x).cast("int")))


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """A column of equally long lists as one array, a row for each list."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def summed(batches: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The sum of equally long arrays of whole numbers, as (slot, amount) rows."""
    total = sum(batches, 0)
    if np.ndim(total):
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], ["slot", "amount"])


def tally(parts: DataFrame, slots: int) -> list[int]:
    """The total of every slot over all tasks. The rows that reach the driver are as many as
    the model has numbers, whatever the size of the data."""
    totals = [0] * slots
    for row in parts.groupBy("slot").agg(F.sum(F.col("amount").cast("decimal(38,0)")).alias("total")).collect():
        totals[row["slot"]] = int(row["total"])
    return totals
