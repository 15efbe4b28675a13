"""Join helpers for the small tenant, settings and campaign tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def combine_single_rows(*parts: DataFrame) -> DataFrame:
    """Merge one-row aggregates with disjoint columns into one row, without a join."""
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part, allowMissingColumns=True)
    columns = []
    for part in parts:
        columns.extend(part.columns)
    return union.agg(*[F.max(c).alias(c) for c in columns])


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a DataFrame that arrives in fewer splits than the cluster has cores.

    CPU-heavy row work (JSON decoding, enrichment) on an input read as one
    or two splits would otherwise run in one or two tasks.  Inputs that are
    already split widely are returned unchanged, so large inputs pay no
    extra shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
