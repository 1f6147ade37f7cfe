"""All-pairs work (nearest neighbours, silhouettes) in bounded blocks.

Rows are hashed into ``nb`` blocks of about ``block_rows`` rows. Every
ordered block pair (a, b) becomes one cogroup: the rows of block a meet the
rows of block b inside a single Arrow-batched pandas task, where NumPy
computes the block of distances and reduces it right away (top-k, sums per
cluster). Pairs are never emitted as rows; each task holds at most two
blocks, whatever the size of the input, and each row is shipped ``nb``
times on each side, as in a blocked matrix product.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 4096
# Rows that the neighbour search compares at a time, and least and most rows of its blocks.
CELL_ROWS = 256
MIN_BLOCK, MAX_BLOCK = 4096, 65_536
# Most rows of a block whose silhouettes are summed.
MAX_SCORED = 32_768

# The block functions run in Python workers; ship this module's code with
# them so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def blocked_pairs(df: DataFrame, id_col: str, fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
                  schema: str, block_rows: int = DEFAULT_BLOCK_ROWS, right: DataFrame | None = None,
                  group_col: str | None = None) -> DataFrame:
    """Apply ``fn(left_rows, right_rows)`` to every ordered pair of blocks of ``df`` (or of ``df`` x ``right``).

    With ``group_col`` only rows of the same group are paired, and each
    group gets as many blocks as its size needs, so a hot group is split
    like any large input.
    """
    right = df if right is None else right
    g = group_col or "__group"
    if group_col is None:
        df, right = df.withColumn(g, F.lit(0)), right.withColumn(g, F.lit(0))
    sizes = (df.groupBy(g).agg(F.count(F.lit(1)).alias("__nl"))
             .join(right.groupBy(g).agg(F.count(F.lit(1)).alias("__nr")), g, "full")
             .select(g, F.greatest(F.coalesce("__nl", F.lit(0)), F.coalesce("__nr", F.lit(0))).alias("__size")))
    # One row per group; with no grouping a single row.
    nb = sizes.select(g, F.greatest(F.lit(1), F.ceil(F.col("__size") / block_rows)).cast("int").alias("__nb"))
    nb = F.broadcast(nb) if group_col is None else nb
    blocks = F.sequence(F.lit(0), F.col("__nb") - 1)

    def home(frame):
        return frame.join(nb, g).withColumn("__home", F.pmod(F.xxhash64(F.col(id_col)), F.col("__nb")))

    lcols = [c for c in df.columns if c != g]
    rcols = [c for c in right.columns if c != g]
    left = home(df).select(g, F.col("__home").alias("__a"), F.explode(blocks).alias("__b"),
                           F.lit(0).alias("__side"), *lcols)
    other = home(right).select(g, F.explode(blocks).alias("__a"), F.col("__home").alias("__b"),
                               F.lit(1).alias("__side"), *rcols)
    both = left.unionByName(other, allowMissingColumns=True)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        side = pdf["__side"].to_numpy()
        return fn(pdf.loc[side == 0, lcols].reset_index(drop=True), pdf.loc[side == 1, rcols].reset_index(drop=True))

    return both.groupBy(g, "__a", "__b").applyInPandas(run, schema)


def empty_frame(**dtypes: str) -> pd.DataFrame:
    """A typed empty result (untyped empty columns do not convert to Arrow)."""
    return pd.DataFrame({name: pd.Series([], dtype=dtype) for name, dtype in dtypes.items()})


def _matrix(pdf: pd.DataFrame, vec_col: str) -> np.ndarray:
    if len(pdf) == 0:
        return np.zeros((0, 0))
    return np.vstack([np.asarray(v, dtype=float) for v in pdf[vec_col]])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance matrix in O(len(a) * len(b)) memory."""
    sq = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None, :] - 2.0 * (a @ b.T)
    return np.sqrt(np.maximum(sq, 0.0))


def cosine_best(df: DataFrame, id_col: str, vec_col: str, block_rows: int = DEFAULT_BLOCK_ROWS,
                decimals: int = 12, right: DataFrame | None = None, group_col: str | None = None) -> DataFrame:
    """For each id, the other id with the highest cosine similarity (ties: smallest id).

    Others come from ``right`` (``df`` by default) and, with ``group_col``,
    from the same group only. A zero vector has similarity 0 with everything.
    Scores are compared after rounding to ``decimals`` places so that equal
    vectors tie exactly.
    """
    def best(l: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        if len(l) == 0 or len(r) == 0:
            return empty_frame(id=object, other=object, score=float)
        a, b = _matrix(l, vec_col), _matrix(r, vec_col)
        na, nbn = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
        denom = np.outer(na, nbn)
        with np.errstate(divide="ignore", invalid="ignore"):
            s = np.where(denom > 0, (a @ b.T) / np.where(denom > 0, denom, 1.0), 0.0)
        lid = l[id_col].to_numpy()
        rid = r[id_col].to_numpy()
        key = np.round(s, decimals)
        key[lid[:, None] == rid[None, :]] = -np.inf
        order_ids = np.argsort(rid, kind="stable")
        key_sorted = key[:, order_ids]
        pick = order_ids[np.argmax(key_sorted, axis=1)]
        keep = np.isfinite(key[np.arange(len(lid)), pick])
        return pd.DataFrame({"id": lid[keep], "other": rid[pick][keep],
                             "score": s[np.arange(len(lid)), pick][keep]})

    cols = [c for c in (id_col, vec_col, group_col) if c]
    cands = blocked_pairs(df.select(*cols), id_col, best, "id string, other string, score double", block_rows,
                          right if right is None else right.select(*cols), group_col)
    chosen = F.min(F.struct(-F.round(F.col("score"), decimals), F.col("other"), F.col("score")))
    return cands.groupBy("id").agg(chosen.alias("m")).select(
        F.col("id"), F.col("m.other").alias("other"), F.col("m.score").alias("score"))


def _cells(points: np.ndarray, size: int) -> list[np.ndarray]:
    """Row numbers of ``points`` in cells of at most ``size`` rows, halved along their longest side."""
    cells, todo = [], [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        if len(rows) <= size:
            cells.append(rows)
            continue
        inside = points[rows]
        side = np.argmax(inside.max(axis=0) - inside.min(axis=0))
        halves = np.argpartition(inside[:, side], len(rows) // 2)
        todo += [rows[halves[:len(rows) // 2]], rows[halves[len(rows) // 2:]]]
    return cells


def _nearest_in_block(a: np.ndarray, b: np.ndarray, a_ids: np.ndarray, b_ids: np.ndarray, k: int,
                      cell_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers (of ``a``, of ``b``) of the ``k`` nearest rows of ``b`` with another id, for every row of ``a``.

    Both are turned to the directions in which ``b`` varies most and cut into
    cells. A cell of ``a`` meets those of ``b`` from near to far, until the gap
    between them is wider than all distances found.
    """
    middle = b.mean(axis=0)
    turn = np.linalg.eigh((b - middle).T @ (b - middle))[1]
    a, b = (a - middle) @ turn, (b - middle) @ turn
    others = _cells(b, cell_rows)
    low, high = np.array([b[c].min(axis=0) for c in others]), np.array([b[c].max(axis=0) for c in others])
    found = []
    for rows in _cells(a, cell_rows):
        points = a[rows]
        gaps = np.linalg.norm(np.maximum(0, np.maximum(low - points.max(axis=0), points.min(axis=0) - high)), axis=1)
        best_d, best = np.full((len(rows), k), np.inf), np.full((len(rows), k), -1)
        reach = best_d.max(axis=1)
        for i in np.argsort(gaps, kind="stable"):
            if gaps[i] > reach.max() * (1 + 1e-9) + 1e-6:
                break
            # Only rows that can have a neighbour in the cell are compared with it.
            outside = np.maximum(0, np.maximum(low[i] - points, points - high[i]))
            near = np.flatnonzero(np.einsum("ij,ij->i", outside, outside) <= (reach * (1 + 1e-9) + 1e-6) ** 2)
            if len(near) == 0:
                continue
            d = _distances(points[near], b[others[i]])
            d[a_ids[rows[near]][:, None] == b_ids[others[i]][None, :]] = np.inf
            nearer = d.min(axis=1) < reach[near]
            near, d = near[nearer], np.hstack([best_d[near[nearer]], d[nearer]])
            pick = np.argpartition(d, k - 1, axis=1)[:, :k]
            known = np.hstack([best[near], np.broadcast_to(others[i], (len(near), len(others[i])))])
            best_d[near], best[near] = np.take_along_axis(d, pick, 1), np.take_along_axis(known, pick, 1)
            reach[near] = best_d[near].max(axis=1)
        hit, rank = np.nonzero(np.isfinite(best_d))
        found.append((rows[hit], best[hit, rank]))
    return tuple(np.concatenate(part) for part in zip(*found))


def nearest_neighbours(df: DataFrame, id_col: str, vec_col: str, k: int,
                       block_rows: int | None = None, cell_rows: int = CELL_ROWS) -> DataFrame:
    """The ``k`` nearest other rows by Euclidean distance: (id, neighbour, distance, rank).

    Blocks are large, as each row is sent once for every block: an eighth of
    the rows, between ``MIN_BLOCK`` and ``MAX_BLOCK``, unless ``block_rows``
    says otherwise. Inside a pair of blocks, cells of up to ``cell_rows`` rows
    are compared from near to far until no nearer row can follow. ``df`` is
    read several times.
    """
    def top(l: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        if len(l) == 0 or len(r) == 0:
            return empty_frame(id=l[id_col].dtype, neighbour=r[id_col].dtype, distance=float)
        a, b = _matrix(l, vec_col), _matrix(r, vec_col)
        lid, rid = l[id_col].to_numpy(), r[id_col].to_numpy()
        rows, cols = _nearest_in_block(a, b, lid, rid, k, cell_rows)
        return pd.DataFrame({"id": lid[rows], "neighbour": rid[cols], "distance": np.linalg.norm(a[rows] - b[cols], axis=1)})

    rows = df.select(id_col, vec_col)
    if block_rows is None:
        block_rows = min(MAX_BLOCK, max(MIN_BLOCK, rows.count() // 8))
    id_type = dict(df.dtypes)[id_col]
    schema = f"id {id_type}, neighbour {id_type}, distance double"
    return _nearest(blocked_pairs(rows, id_col, top, schema, block_rows), k)


def _nearest(found: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("id").orderBy("distance", "neighbour")
    return found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def silhouettes(df: DataFrame, id_col: str, vec_col: str, label_cols: Sequence[str],
                block_rows: int | None = None) -> DataFrame:
    """Mean Euclidean silhouette of each clustering in ``label_cols``: (clustering, silhouette).

    Each block pair yields, per row, the sum of distances to every label of
    every clustering in the other block, in one array; the arrays are then added
    up per row. Inside a pair, ``CELL_ROWS`` rows are compared with so many at a
    time that distances take a few megabytes, so blocks can be large (an eighth
    of the rows, up to ``MAX_SCORED``, by default) and sums are few. A row alone in
    its cluster scores 0; NULL with fewer than two labels. ``df`` is read several times.
    """
    label_cols = list(label_cols)
    if block_rows is None:
        block_rows = min(MAX_SCORED, max(MIN_BLOCK, df.count() // 8))
    named = F.inline(F.array(*[F.struct(F.lit(i).alias("clustering"), F.col(c).cast("int").alias("label")) for i, c in enumerate(label_cols)]))
    # One row per cluster.
    clusters = sorted((r[0], r[1], r[2]) for r in df.select(named).groupBy("clustering", "label").count().collect())
    place = {(c, label): i for i, (c, label, _) in enumerate(clusters)}
    sizes, of = np.array([n for *_, n in clusters], dtype=float), np.array([c for c, *_ in clusters])

    def places(rows: pd.DataFrame) -> np.ndarray:
        return np.column_stack([rows[name].map(lambda v, i=i: place[i, v]) for i, name in enumerate(label_cols)])

    def sums(l: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        if len(l) == 0 or len(r) == 0:
            return empty_frame(id=l[id_col].dtype, own=object, dist=object)
        a, b = _matrix(l, vec_col), _matrix(r, vec_col)
        total, at = np.zeros((len(a), len(place))), places(r)
        for j in range(0, len(b), 16 * CELL_ROWS):
            near = b[j:j + 16 * CELL_ROWS]
            member = np.zeros((len(near), len(place)))
            np.put_along_axis(member, at[j:j + 16 * CELL_ROWS], 1.0, 1)
            for i in range(0, len(a), CELL_ROWS):
                total[i:i + CELL_ROWS] += _distances(a[i:i + CELL_ROWS], near) @ member
        return pd.DataFrame({"id": l[id_col], "own": list(places(l)), "dist": list(total)})

    @F.pandas_udf("array<double>")
    def score(own: pd.Series, dist: pd.Series) -> pd.Series:
        own, dist = np.stack(own.to_list()), np.stack(dist.to_list())
        found = np.zeros(own.shape)
        for c in range(len(label_cols)):
            mine, inside = own[:, c], np.flatnonzero(of == c)
            others = np.where(inside == mine[:, None], np.inf, dist[:, inside] / sizes[inside])
            n, b = sizes[mine], others.min(axis=1)
            a = np.take_along_axis(dist, mine[:, None], 1)[:, 0] / np.maximum(n - 1, 1)
            wide = np.maximum(a, b)
            found[:, c] = np.where((n > 1) & (wide > 0) & np.isfinite(b), (b - a) / np.where(wide > 0, wide, 1), 0.0)
        return pd.Series(list(found))

    parts = blocked_pairs(df.select(id_col, vec_col, *label_cols), id_col, sums,
                          f"id {dict(df.dtypes)[id_col]}, own array<int>, dist array<double>", block_rows)
    added = parts.groupBy("id").agg(F.first("own").alias("own"), *[F.sum(F.col("dist")[i]).alias(f"d{i}") for i in range(len(place))])
    scores = added.select(score("own", F.array(*[f"d{i}" for i in range(len(place))])).alias("s"))
    several = [int((of == c).sum()) > 1 for c in range(len(label_cols))]
    means = scores.agg(*[F.avg(F.col("s")[c]).alias(f"m{c}") for c in range(len(label_cols))])
    return means.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("clustering"), (F.col(f"m{c}") if several[c] else F.lit(None).cast("double")).alias("silhouette"))
        for c, name in enumerate(label_cols)])))
