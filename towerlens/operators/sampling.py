"""Exact, reproducible sampling without a global sort.

Rows are ordered by a seeded 64-bit hash of their key, so a draw depends on
the seed and the data only, never on partitioning or row order. Exact
counts ("exactly k rows") need a global rank; instead of an unpartitioned
window, the hash range is cut into 2**16 equal buckets, a per-bucket
histogram (at most 65,536 numbers) gives every bucket its offset, and only
the rows of one boundary bucket are ranked inside it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 16


def hash_order(keys: Sequence[str], seed: int) -> Column:
    """Seeded 64-bit hash of the key columns."""
    return F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])


def _bucketed(df: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    h = hash_order(keys, seed)
    return df.withColumn("__h", h).withColumn("__b", F.shiftright(F.col("__h"), 64 - BUCKET_BITS))


def _histogram(df: DataFrame) -> list[tuple[int, int]]:
    rows = df.groupBy("__b").agg(F.count(F.lit(1)).alias("n")).collect()
    return sorted((r["__b"], r["n"]) for r in rows)


def smallest_by_hash(df: DataFrame, k: int, keys: Sequence[str], seed: int) -> DataFrame:
    """Exactly ``min(k, count)`` rows: those with the smallest (hash, key) order."""
    b = _bucketed(df, keys, seed)
    hist = _histogram(b)
    taken, boundary, rest = 0, None, 0
    for bucket, n in hist:
        if taken + n >= k:
            boundary, rest = bucket, k - taken
            break
        taken += n
    cols = df.columns
    if boundary is None:
        return df
    below = b.where(F.col("__b") < boundary).select(*cols)
    if rest == 0:
        return below
    w = Window.partitionBy("__b").orderBy("__h", *keys)
    edge = (b.where(F.col("__b") == boundary).withColumn("__r", F.row_number().over(w))
            .where(F.col("__r") <= rest).select(*cols))
    return below.unionByName(edge)


def with_hash_index(df: DataFrame, keys: Sequence[str], seed: int, index_col: str = "index") -> DataFrame:
    """Add a dense 0-based index in (hash, key) order, computed bucket by bucket."""
    b = _bucketed(df, keys, seed)
    hist = _histogram(b)
    offsets, running = [], 0
    for bucket, n in hist:
        offsets.append((bucket, running))
        running += n
    spark = df.sparkSession
    # At most 2**16 rows: one per non-empty hash bucket.
    off = spark.createDataFrame(offsets, "__b long, __offset long") if offsets else None
    if off is None:
        return df.withColumn(index_col, F.lit(None).cast("long")).limit(0)
    w = Window.partitionBy("__b").orderBy("__h", *keys)
    return (b.join(F.broadcast(off), "__b")
            .withColumn(index_col, F.col("__offset") + F.row_number().over(w) - 1)
            .drop("__h", "__b", "__offset"))


def sample_exact(df: DataFrame, fraction: float, keys: Sequence[str], seed: int = 42) -> DataFrame:
    """Exactly ``floor(fraction * n)`` rows without replacement."""
    n = df.count()
    return smallest_by_hash(df, int(math.floor(fraction * n + 1e-9)), keys, seed)


def undersample(df: DataFrame, label: str, keys: Sequence[str], seed: int = 42,
                minority=1, majority=0) -> DataFrame:
    """All ``minority`` rows plus as many ``majority`` rows (all of them if fewer), without replacement."""
    minority_rows = df.where(F.col(label) == minority)
    count = minority_rows.count()
    return minority_rows.unionByName(smallest_by_hash(df.where(F.col(label) == majority), count, keys, seed))


def split_exact(df: DataFrame, test_fraction: float, keys: Sequence[str], seed: int = 42,
                split_col: str = "split") -> DataFrame:
    """Mark exactly ``ceil(test_fraction * n)`` rows 'test' and the rest 'train' (not stratified)."""
    n = df.count()
    k = int(math.ceil(test_fraction * n - 1e-9))
    test = smallest_by_hash(df, k, keys, seed).select(*keys).withColumn("__test", F.lit(True))
    return (df.join(test, list(keys), "left")
            .withColumn(split_col, F.when(F.col("__test"), "test").otherwise("train")).drop("__test"))


def oversample(df: DataFrame, label: str, keys: Sequence[str], seed: int = 42) -> DataFrame:
    """Every majority row once plus exactly M minority rows drawn with replacement (M = majority count).

    The majority is the label value with more rows (ties: the smaller
    value). Minority rows get a dense hash index; draw ``d`` of
    ``range(M)`` picks index ``hash(seed, d) mod m``, so draws are
    reproducible and spread over all tasks.
    """
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2:
        return df
    (v0, n0), (v1, n1) = sorted(counts.items())
    majority, big, minority, small = (v0, n0, v1, n1) if n0 >= n1 else (v1, n1, v0, n0)
    indexed = with_hash_index(df.where(F.col(label) == minority), keys, seed, "__idx")
    spark = df.sparkSession
    draws = spark.range(big).select(
        F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(small)).alias("__idx"))
    drawn = draws.join(indexed, "__idx").drop("__idx")
    return df.where(F.col(label) == majority).unionByName(drawn.select(*df.columns))
