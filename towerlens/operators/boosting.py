"""Boosted trees that can go on growing.

Each row carries its running score, the log-odds that the trees so far give it.
A round fits one MLlib regression tree to what the score leaves unexplained and
adds its output, so growing further never touches earlier trees, and a model is
grown only as long as it gets better.

Trees split an input between a few ranges only, so rows that agree in all
ranges and in the label are alike to them. They are merged into one row with
their number before the first round; what a round costs grows with the number
of different rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer, ElementwiseProduct, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerlens.operators.models import MISSING, roc_auc
from towerlens.session import cut_lineage

# The step towards a label is held within this range where the model is already sure.
MAX_STEP = 4.0
# Ranges of an input, as many as MLlib's trees tell apart.
RANGES = 32
# The plan of a score is cut after so many trees.
TREES_PER_PLAN = 10


class BoostedTrees:
    """A binary classifier on ``features``; missing values count as -1, below every count and amount.

    A round's tree has Newton leaves: it is the weighted least-squares fit of
    (label - p) / (p (1 - p)) with weights p (1 - p). ``row_share`` and
    ``column_share`` draw the rows and columns that each tree may use, by seed
    and round. The first rows started decide the ranges of the inputs.
    """

    def __init__(self, features: Sequence[str], rate: float = 0.3, depth: int = 6, row_share: float = 1.0,
                 column_share: float = 1.0, seed: int = 42):
        self.features = list(features)
        self.rate, self.depth = rate, depth
        self.row_share, self.column_share, self.seed = row_share, column_share, seed
        self.trees: list[DecisionTreeRegressionModel] = []
        self.edges: list[list[float]] = []

    def start(self, df: DataFrame, merge: Sequence[str] | None = None) -> DataFrame:
        """``df`` with the vector of inputs ``__x``, each as the number of its range, and the score ``__score`` before the first tree.

        With ``merge``, rows that are equal in these columns and in ``__x`` become one, with their number ``__copies``.
        """
        inputs, ranges = [f"__in_{c}" for c in self.features], [f"__range_{c}" for c in self.features]
        filled = [F.coalesce(F.col(c).cast("double"), F.lit(MISSING)) for c in self.features]
        if not self.edges:
            shares = [i / RANGES for i in range(1, RANGES)]
            cuts = df.agg(*[F.percentile_approx(x, shares, 10_000) for x in filled]).first()
            self.edges = [sorted({float(v) for v in c or [] if np.isfinite(v)}) or [0.0] for c in cuts]
        splits = [[float("-inf"), *e, float("inf")] for e in self.edges]
        rows = Bucketizer(splitsArray=splits, inputCols=inputs, outputCols=ranges, handleInvalid="keep").transform(
            df.withColumns(dict(zip(inputs, filled)))).drop(*inputs)
        if merge is not None:
            rows = rows.groupBy(*merge, *ranges).agg(F.count(F.lit(1)).alias("__copies"))
        return VectorAssembler(inputCols=ranges, outputCol="__x").transform(rows).drop(*ranges).withColumn("__score", F.lit(0.0))

    def add(self, rows: DataFrame, trees: Sequence[DecisionTreeRegressionModel]) -> DataFrame:
        """Rows from :meth:`start` with the output of ``trees`` added to their score."""
        for n, tree in enumerate(trees, 1):
            scored = tree.copy().setFeaturesCol("__x").setPredictionCol("__tree").transform(rows)
            rows = scored.withColumn("__score", F.col("__score") + self.rate * F.col("__tree")).drop("__tree")
            if n % TREES_PER_PLAN == 0 and n < len(trees):
                rows = cut_lineage(rows)
        return rows

    def grow(self, rows: DataFrame, label: str) -> DataFrame:
        """Grow one tree on ``rows`` from :meth:`start` that have the score of all trees so far; returns their new score."""
        number = len(self.trees)
        p = 1 / (1 + F.exp(-F.col("__score")))
        weight = F.greatest(p * (1 - p), F.lit(1e-6))
        step = F.greatest(F.lit(-MAX_STEP), F.least(F.lit(MAX_STEP), (F.col(label) - p) / weight))
        copies = F.col("__copies") if "__copies" in rows.columns else F.lit(1)
        drawn = rows
        if self.row_share < 1:
            ticket = F.pmod(F.xxhash64(F.lit(self.seed), F.lit(number), F.col("__x")), F.lit(1 << 20))
            drawn = rows.where(ticket < self.row_share * (1 << 20))
        inputs = "__x"
        if self.column_share < 1:
            # A column that is zero everywhere is never split on.
            order = np.random.default_rng((self.seed, number)).permutation(len(self.features))
            mask = np.isin(np.arange(len(order)), order[:max(1, round(self.column_share * len(order)))]).astype(float)
            drawn = ElementwiseProduct(scalingVec=Vectors.dense(mask), inputCol="__x", outputCol="__drawn").transform(drawn)
            inputs = "__drawn"
        fit = DecisionTreeRegressor(featuresCol=inputs, labelCol="__step", weightCol="__weight", maxDepth=self.depth, seed=self.seed)
        self.trees.append(fit.fit(drawn.select(inputs, step.alias("__step"), (weight * copies).alias("__weight"))))
        rows = self.add(rows, self.trees[-1:])
        return cut_lineage(rows) if len(self.trees) % TREES_PER_PLAN == 0 else rows

    def predict(self, df: DataFrame, prob_col: str = "prob", rounds: int | None = None) -> DataFrame:
        """``df`` with the probability of label 1 after the first ``rounds`` trees (all by default)."""
        scored = self.add(self.start(df), self.trees[:rounds])
        return scored.withColumn(prob_col, probability(F.col("__score"))).select(*df.columns, prob_col)


def probability(score: Column) -> Column:
    return 1 / (1 + F.exp(-score))


def auc_per_round(model: BoostedTrees, held_out: DataFrame, label: str, first: int) -> tuple[DataFrame, list[float | None]]:
    """Score of ``held_out``, merged rows, with the trees from number ``first`` on added, and the exact AUC after each of them."""
    rows = held_out.withColumn("__scores", F.array().cast("array<double>"))
    for tree in model.trees[first:]:
        rows = model.add(rows, [tree]).withColumn("__scores", F.array_append("__scores", F.col("__score")))
    rows = cut_lineage(rows)
    long = rows.select(label, "__copies", F.posexplode("__scores").alias("round", "score"))
    found = {r["round"]: r["auc"] for r in roc_auc(long, label, "score", ["round"], "__copies").collect()}
    return rows.drop("__scores"), [found.get(i) for i in range(len(model.trees) - first)]


def grow_while_better(model: BoostedTrees, train: DataFrame, held_out: DataFrame, label: str, max_rounds: int = 100,
                      patience: int = 10) -> list[float | None]:
    """Grow ``model`` until ``patience`` trees in a row don't raise the AUC on ``held_out`` above the best before them.

    The AUC after each round is returned, and the model keeps the trees up to
    the best one (the first of several). Rounds are judged ``patience`` at a
    time; trees grown beyond the end of the search are dropped. An AUC is null
    if the held-out rows have one class only; then only the first tree is kept.
    """
    rows, judged = cut_lineage(model.start(train, [label])), cut_lineage(model.start(held_out, [label]))
    aucs: list[float | None] = []
    best = 0
    while len(aucs) < max_rounds:
        first = len(model.trees)
        for _ in range(min(patience, max_rounds - first)):
            rows = model.grow(rows, label)
        judged, found = auc_per_round(model, judged, label, first)
        for auc in found:
            aucs.append(auc)
            if auc is not None and (aucs[best] is None or auc > aucs[best]):
                best = len(aucs) - 1
            if len(aucs) - 1 - best == patience:
                del model.trees[best + 1:]
                return aucs
    del model.trees[best + 1:]
    return aucs
