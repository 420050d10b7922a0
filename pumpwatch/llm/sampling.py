"""Bounded samples of labelled rows, for fitting small models on Spark's driver."""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Longer texts are not sampled, so that a sample's size in bytes is bounded as well.
LONGEST_TEXT = 50_000


def labelled_sample(rows: DataFrame, label: str, per_class: int) -> tuple[pa.Table, dict]:
    """About ``per_class`` rows (id, text, label) of every label value, and the rows of each value.

    The labels are counted over all rows; then each row takes part if the hash
    of its id falls under its label's share, so the same rows always give the
    same sample and texts are only gathered for the rows that take part. Texts of
    more than ``LONGEST_TEXT`` characters count, but take no part.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    draw = F.pmod(F.xxhash64("id", F.lit(17)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    taken = [(F.col(label) == F.lit(value)) & (draw < F.lit(per_class / count))
             for value, count in counts.items()]
    if not taken:
        return rows.limit(0).toArrow(), counts
    short = F.coalesce(F.length("text"), F.lit(0)) <= LONGEST_TEXT
    sample = rows.where(short & reduce(lambda a, b: a | b, taken)).select("id", "text", label).toArrow()
    return sample.sort_by([("id", "ascending"), ("text", "ascending")]), counts
