"""Evaluate expensive per-row expressions exactly once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_once(df: DataFrame, passthrough: Sequence[Column | str], computed: Sequence[Column]) -> DataFrame:
    """``df.select(*passthrough, *computed)``, evaluating ``computed`` once per row.

    A plain projection lets the optimizer copy its expressions into every filter it
    pushes below it (for example the not-null filters it infers from join keys), and
    filters get no common-subexpression elimination, so a parse referenced by many
    filter terms runs many times per row. Producing the computed columns through a
    one-row ``inline`` keeps filters on them above it: the parse runs once, and the
    filters read its output. Pass-through columns stay outside the ``inline``, so
    filters on them still reach the scan and unused ones are still pruned.
    """
    keep = [F.col(c) if isinstance(c, str) else c for c in passthrough]
    return df.select(*keep, F.inline(F.array(F.struct(*computed))))
