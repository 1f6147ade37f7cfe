"""Profiling and summary statistics, each computed in one or two passes.

Wide aggregates are computed in a single ``agg`` (one scan, partial
aggregation before the shuffle) and turned into long form with ``inline``.
Global constants that later steps need (fences, extremes) are scalar
subqueries, so results stay lazy DataFrames and nothing is collected.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from towerlens.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _num(c: str) -> Column:
    """Column as double with NaN read as missing."""
    x = F.col(c).cast("double")
    return F.when(~F.isnan(x), x)


def _long(df: DataFrame, cols: Sequence[str], by: Sequence[str], name: str) -> DataFrame:
    """One row (``by``, ``name``, ``v``) per present value of ``cols``."""
    values = F.array(*[F.struct(F.lit(c).alias(name), _num(c).alias("v")) for c in cols])
    return df.select(*by, F.inline(values)).where(F.col("v").isNotNull())


def _match(keys: Sequence[str], left: str, right: str) -> list[Column]:
    return [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys]


def exact_quantiles(values: DataFrame, keys: Sequence[str], probs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Linearly interpolated quantiles of the double column ``v`` per group: ``keys``, ``n`` and the array ``q``.

    An approximate sketch cuts the values of each group into parts that are
    narrow around the wanted quantiles. The counts of the parts tell exactly
    which of them hold the wanted ranks, and only these are put in order, each
    by itself; so no task needs all values of a group. ``values`` has no
    missing ``v`` and is read three times.
    """
    keys = list(keys)
    edges = sorted({min(1.0, max(0.0, p + side / accuracy)) for p in probs for side in (-2, 2)})
    cuts = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("v", edges, accuracy).alias("cuts"))
    part = sum((F.col("v") > F.col("cuts")[i]).cast("int") for i in range(len(edges)))
    # Small tables here have at most groups x parts rows.
    placed = (values.alias("a").join(F.broadcast(cuts.alias("b")), _match(keys, "a", "b"))
              .select("a.*", "n", part.alias("part")))
    place = lambda p: F.lit(float(p)) * (F.col("n") - 1)
    ranks = F.array_distinct(F.array(*[side(place(p)) for p in probs for side in (F.floor, F.ceil)]))
    end = F.sum("size").over(Window.partitionBy(*keys).orderBy("part"))
    wanted = (placed.groupBy(*keys, "n", "part").agg(F.count(F.lit(1)).alias("size"))
              .withColumn("start", end - F.col("size"))
              .withColumn("ranks", F.filter(ranks, lambda r: (r >= F.col("start")) & (r < F.col("start") + F.col("size"))))
              .where(F.size("ranks") > 0).drop("n", "size"))
    copies = (placed.alias("a").join(F.broadcast(wanted.alias("b")), _match([*keys, "part"], "a", "b"))
              .select("a.*", "b.start", "b.ranks")
              .groupBy(*keys, "n", "part", "start", "ranks", "v").agg(F.count(F.lit(1)).alias("copies")))
    after = F.col("start") + F.sum("copies").over(Window.partitionBy(*keys, "part").orderBy("v"))
    found = (copies.withColumn("after", after)
             .withColumn("rank", F.explode(F.filter("ranks", lambda r: (r < F.col("after")) & (r >= F.col("after") - F.col("copies")))))
             .groupBy(*keys, "n").agg(F.map_from_entries(F.collect_list(F.struct("rank", "v"))).alias("at")))

    def quantile(p: float) -> Column:
        low, high = F.floor(place(p)), F.ceil(place(p))
        a, b = F.col("at")[low], F.col("at")[high]
        return F.when(low == high, a).otherwise((high - place(p)) * a + (place(p) - low) * b)

    return found.select(*keys, "n", F.array(*map(quantile, probs)).alias("q"))


def describe(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (),
             probs: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column (and group).

    Long form: one row per (group..., measure). NULL and NaN are skipped.
    """
    by = list(by)
    aggs = []
    for c in cols:
        x = _num(c)
        aggs.append(F.struct(
            F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
            F.min(x).alias("min"), F.max(x).alias("max")).alias(c))
    wide = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).alias("s")) for c in cols])
    keys = [*by, "measure"]
    quantiles = exact_quantiles(_long(df, cols, by, "measure"), keys, probs)
    # One row per group and column on both sides.
    long = (wide.select(*by, F.inline(rows)).alias("a")
            .join(F.broadcast(quantiles.alias("b")), _match(keys, "a", "b"), "left").select("a.*", "b.q"))
    names = [f"p{int(round(p * 100))}" for p in probs]
    return long.select(*keys, F.col("s.count").alias("count"), F.col("s.mean").alias("mean"),
                       F.col("s.std").alias("std"), F.col("s.min").alias("min"),
                       *[F.col("q")[i].alias(n) for i, n in enumerate(names)],
                       F.col("s.max").alias("max"))


def profile(df: DataFrame) -> DataFrame:
    """Per column: Spark type name, table row count, missing values (NaN included) and zeros."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        missing = c.isNull()
        if isinstance(f.dataType, (DoubleType, FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f"{f.name}__missing"))
        if isinstance(f.dataType, StringType):
            aggs.append(F.lit(None).cast("long").alias(f"{f.name}__zeros"))
        else:
            aggs.append(F.count_if(F.coalesce(c == 0, F.lit(False))).alias(f"{f.name}__zeros"))
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("data_type"),
                              F.col("__rows").alias("rows"), F.col(f"{f.name}__missing").alias("missing"),
                              F.col(f"{f.name}__zeros").alias("zeros")) for f in df.schema.fields])
    return wide.select(F.inline(rows))


def _moment_sums(pdfs, d: int, shift):
    """Per partition: pairwise-complete counts and sums as flattened d x d matrices."""
    n = np.zeros((d, d))
    sx = np.zeros((d, d))
    sxx = np.zeros((d, d))
    sxy = np.zeros((d, d))
    for pdf in pdfs:
        x = pdf.to_numpy(dtype=float) - shift
        m = (~np.isnan(x)).astype(float)
        x0 = np.nan_to_num(x)
        n += m.T @ m
        sx += x0.T @ m
        sxx += (x0 * x0).T @ m
        sxy += x0.T @ x0
    yield pd.DataFrame({"kind": ["n", "sx", "sxx", "sxy"],
                        "v": [a.ravel().tolist() for a in (n, sx, sxx, sxy)]})


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise-complete rows (NULL and NaN skipped).

    Each task reduces its rows to masked d x d moment matrices with NumPy
    (values shifted by the column means for precision); Spark adds the
    matrices up, and only the d x d totals reach the driver. NULL when
    fewer than two complete rows or when either side is constant on them.
    """
    cols = list(cols)
    d = len(cols)
    values = cut_lineage(df.select(*[_num(c).alias(c) for c in cols]))
    means = values.agg(*[F.avg(c).alias(c) for c in cols]).first()
    shift = np.array([means[c] if means[c] is not None else 0.0 for c in cols])
    partial = values.mapInPandas(lambda it: _moment_sums(it, d, shift), "kind string, v array<double>")
    totals = (partial.select("kind", F.posexplode("v").alias("i", "x")).groupBy("kind", "i")
              .agg(F.sum("x").alias("x")).collect())
    m = {k: np.zeros(d * d) for k in ("n", "sx", "sxx", "sxy")}
    for r in totals:
        m[r["kind"]][r["i"]] = r["x"]
    n, sx, sxx, sxy = (m[k].reshape(d, d) for k in ("n", "sx", "sxx", "sxy"))
    rows = []
    for i in range(d):
        for j in range(d):
            cnt = n[i, j]
            corr = None
            if cnt >= 2:
                # sx[i, j]: sum of column i over rows where j is present; sx[j, i] likewise.
                cov = sxy[i, j] - sx[i, j] * sx[j, i] / cnt
                va = sxx[i, j] - sx[i, j] ** 2 / cnt
                vb = sxx[j, i] - sx[j, i] ** 2 / cnt
                # A constant column leaves only rounding errors, measured against its own squares.
                if va > 1e-12 * sxx[i, j] and vb > 1e-12 * sxx[j, i]:
                    corr = 1.0 if i == j else float(max(-1.0, min(1.0, cov / np.sqrt(va * vb))))
            rows.append((cols[i], cols[j], corr))
    # d x d summary computed from the distributed moment sums.
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, corr double")


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width bins between the minimum and maximum, the last bin closed; empty bins kept."""
    x = _num(col)
    values = df.select(x.alias("v")).where(F.col("v").isNotNull())
    ext = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    bounds = ext.select(F.struct("lo", "hi").alias("b")).scalar()
    lo, hi = bounds["lo"], bounds["hi"]
    width = (hi - lo) / bins
    nbins = F.when(hi > lo, F.lit(bins)).otherwise(F.lit(1))
    b = F.when(hi > lo, F.least(F.floor((F.col("v") - lo) / width).cast("int") + 1, F.lit(bins))).otherwise(1)
    counts = values.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    spine = (values.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
             .where((F.col("bin") <= nbins) & lo.isNotNull()))
    return (spine.join(counts, "bin", "left")
            .select("bin",
                    F.when(hi > lo, lo + (F.col("bin") - 1) * width).otherwise(lo).alias("lower"),
                    F.when(hi > lo, F.when(F.col("bin") == bins, hi).otherwise(lo + F.col("bin") * width))
                    .otherwise(hi).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def box_stats(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (furthest values inside the fences) and outlier counts per column and group.

    Pass 1 computes the quartiles per group; pass 2 compares every value
    with its group's fences. With groups, the quartile table has one row
    per group and is joined back on the group keys.
    """
    by = list(by)
    long = _long(df, cols, by, "feature")
    keys = [*by, "feature"]
    q = cut_lineage(exact_quantiles(long, keys, (0.25, 0.5, 0.75)))
    q = q.select(*keys, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                 F.col("q")[2].alias("q3"))
    q = q.withColumns({"lower": F.col("q1") - k * (F.col("q3") - F.col("q1")),
                       "upper": F.col("q3") + k * (F.col("q3") - F.col("q1"))})
    # One row per (group, feature): bounded by the group count times the column count.
    joined = long.join(F.broadcast(q), keys)
    inside = (F.col("v") >= F.col("lower")) & (F.col("v") <= F.col("upper"))
    stats = joined.groupBy(*keys).agg(
        F.min(F.when(inside, F.col("v"))).alias("whisker_lo"),
        F.max(F.when(inside, F.col("v"))).alias("whisker_hi"),
        F.count_if(~inside).alias("outliers"))
    return q.join(stats, keys).select(*keys, "n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "outliers")


def density(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points from min to max, Scott bandwidth.

    Each value contributes to every grid point inside its own task
    (``posexplode`` feeds a partial aggregate), so only ``points`` partial
    sums per partition are shuffled. Equal values have no bandwidth: the
    result is empty.
    """
    values = df.select(_num(col).alias("v")).where(F.col("v").isNotNull())
    st = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.stddev_samp("v").alias("s"),
                    F.count(F.lit(1)).alias("n"))
    p = st.select(F.struct("lo", "hi", "s", "n").alias("p")).scalar()
    h = F.when(p["s"] > 0, p["s"] * F.pow(p["n"].cast("double"), F.lit(-0.2)))
    step = (p["hi"] - p["lo"]) / (points - 1)
    # Scalar subqueries cannot sit inside lambdas, so the constants become columns first.
    base = values.select("v", p["lo"].alias("lo"), step.alias("step"), h.alias("h"))
    grid = F.transform(F.sequence(F.lit(0), F.lit(points - 1)), lambda i: F.col("lo") + i * F.col("step"))
    contrib = F.transform(grid, lambda x: F.exp(-F.pow((x - F.col("v")) / F.col("h"), 2) / 2))
    exploded = base.select(F.posexplode(contrib).alias("point", "k"))
    norm = h * math.sqrt(2 * math.pi)
    return (exploded.groupBy("point").agg(F.avg("k").alias("mean_k"))
            .where(p["s"] > 0)
            .select(F.col("point").cast("int").alias("point"),
                    (p["lo"] + F.col("point") * step).alias("x"),
                    (F.col("mean_k") / norm).alias("density")))
