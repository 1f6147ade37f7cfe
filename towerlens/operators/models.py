"""Model fitting, scoring and evaluation on Spark.

Boosted trees and k-means are MLlib estimators. Evaluation is exact and
distributed: ROC/AUC need cumulative class counts in score order, which
are computed per score range (cut points from an approximate quantile
sketch) plus per-range offsets, never with an unpartitioned window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Bucketizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from towerlens.session import cut_lineage

RANGES = 256


MISSING = -1.0


def fit_boosted(train: DataFrame, features: Sequence[str], label: str, missing: float = MISSING,
                **params) -> PipelineModel:
    """Boosted binary trees on ``features``; ``params`` are GBTClassifier parameters.

    MLlib trees take no missing values, so a missing input becomes
    ``missing`` (by default -1, below every count and amount) inside the
    pipeline, and scoring applies the same rule.
    """
    filled = ", ".join(f"coalesce(CAST(`{c}` AS DOUBLE), {missing}) AS `__in_{c}`" for c in features)
    prepare = SQLTransformer(statement=f"SELECT *, {filled} FROM __THIS__")
    assembler = VectorAssembler(inputCols=[f"__in_{c}" for c in features], outputCol="__features")
    gbt = GBTClassifier(featuresCol="__features", labelCol=label, **params)
    return Pipeline(stages=[prepare, assembler, gbt]).fit(train.withColumn(label, F.col(label).cast("double")))


def predict_proba(model: PipelineModel, df: DataFrame, prob_col: str = "prob") -> DataFrame:
    """Positive-class probability of a fitted pipeline, added as ``prob_col``."""
    out = model.transform(df)
    return out.withColumn(prob_col, vector_to_array(F.col("probability"))[1]).select(*df.columns, prob_col)


def running_before(df: DataFrame, order_col: str, cols: Sequence[str], partition: Sequence[str] = (),
                   ranges: int = RANGES) -> DataFrame:
    """Add ``<c>_before``: the sum of ``c`` over rows with a smaller ``order_col`` (same partition).

    ``order_col`` must be unique within a partition. Rows are cut into
    score ranges by approximate quantiles; a small table of per-range
    totals (partitions x ranges rows) supplies offsets, and each range is
    summed by a window of its own.
    """
    partition = list(partition)
    probs = [i / ranges for i in range(1, ranges)]
    cuts = df.agg(F.percentile_approx(order_col, probs, 10000).alias("c")).first()["c"] or []
    splits = [float("-inf"), *sorted(set(float(c) for c in cuts)), float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol=order_col, outputCol="__range").transform(
        df.withColumn(order_col, F.col(order_col).cast("double")))
    totals = bucketed.groupBy(*partition, "__range").agg(*[F.sum(c).alias(f"__t_{c}") for c in cols])
    wo = Window.partitionBy(*partition).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*partition, "__range",
                            *[F.coalesce(F.sum(f"__t_{c}").over(wo), F.lit(0)).alias(f"__o_{c}") for c in cols])
    w = Window.partitionBy(*partition, "__range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (bucketed.join(offsets, [*partition, "__range"])
            .withColumns({f"{c}_before": F.col(f"__o_{c}") + F.coalesce(F.sum(c).over(w), F.lit(0)) for c in cols})
            .drop("__range", *[f"__o_{c}" for c in cols]))


def score_counts(df: DataFrame, label: str, score: str, partition: Sequence[str] = (), copies: str | None = None) -> DataFrame:
    """Positives and negatives per distinct score; a row counts ``copies`` times (once by default)."""
    n = F.lit(1) if copies is None else F.col(copies)
    return df.groupBy(*partition, F.col(score).cast("double").alias("score")).agg(
        F.sum(F.when(F.col(label) == 1, n).otherwise(0)).alias("pos"), F.sum(F.when(F.col(label) != 1, n).otherwise(0)).alias("neg"))


def roc_auc(df: DataFrame, label: str, score: str, partition: Sequence[str] = (), copies: str | None = None) -> DataFrame:
    """Exact ROC AUC (tied scores count one half) per partition, in column ``auc``; ``df`` is read once."""
    counts = running_before(cut_lineage(score_counts(df, label, score, partition, copies)), "score", ["neg"], partition)
    agg = counts.groupBy(*partition).agg(
        F.sum(F.col("pos") * (F.col("neg_before") + 0.5 * F.col("neg"))).alias("__num"),
        F.sum("pos").alias("__p"), F.sum("neg").alias("__n"))
    return agg.select(*partition, F.try_divide(F.col("__num"), F.col("__p") * F.col("__n")).alias("auc"))


def roc_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """(threshold, fpr, tpr) for every distinct score and for +infinity (rates of scores >= threshold)."""
    counts = running_before(score_counts(df, label, score), "score", ["pos", "neg"])
    totals = counts.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    t = totals.select(F.struct("p", "n").alias("t")).scalar()
    curve = counts.select(F.col("score").alias("threshold"),
                          F.try_divide((t["n"] - F.col("neg_before")).cast("double"), t["n"]).alias("fpr"),
                          F.try_divide((t["p"] - F.col("pos_before")).cast("double"), t["p"]).alias("tpr"))
    start = totals.select(F.lit(float("inf")).alias("threshold"),
                          F.when(F.col("n") > 0, F.lit(0.0)).alias("fpr"),
                          F.when(F.col("p") > 0, F.lit(0.0)).alias("tpr"))
    return curve.unionByName(start)


def confusion_counts(df: DataFrame, label: str, pred: str) -> DataFrame:
    """One row: tp, fp, tn, fn and n."""
    y, p = F.col(label) == 1, F.col(pred) == 1
    return df.agg(F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"),
                  F.count_if(~y & ~p).alias("tn"), F.count_if(y & ~p).alias("fn"),
                  F.count(F.lit(1)).alias("n"))


def classification_report(df: DataFrame, label: str, pred: str) -> DataFrame:
    """Precision, recall, F1 and support per class (0, 1) and their macro and weighted means."""
    c = confusion_counts(df, label, pred)

    def cls(name, correct, predicted, support):
        precision = F.try_divide(correct.cast("double"), predicted)
        recall = F.try_divide(correct.cast("double"), support)
        f1 = F.when((precision == 0) & (recall == 0), F.lit(0.0)).otherwise(
            F.try_divide(2 * precision * recall, precision + recall))
        return F.struct(F.lit(name).alias("label"), precision.alias("precision"), recall.alias("recall"),
                        f1.alias("f1"), support.cast("long").alias("support"))

    per = c.select(cls("0", F.col("tn"), F.col("tn") + F.col("fn"), F.col("tn") + F.col("fp")).alias("c0"),
                   cls("1", F.col("tp"), F.col("tp") + F.col("fp"), F.col("tp") + F.col("fn")).alias("c1"))
    total = F.col("c0.support") + F.col("c1.support")

    def mean(field, weighted):
        if weighted:
            return F.try_divide(F.col(f"c0.{field}") * F.col("c0.support") + F.col(f"c1.{field}") * F.col("c1.support"),
                                total.cast("double"))
        return (F.col(f"c0.{field}") + F.col(f"c1.{field}")) / 2

    avgs = [F.struct(F.lit(name).alias("label"), mean("precision", w).alias("precision"),
                     mean("recall", w).alias("recall"), mean("f1", w).alias("f1"), total.alias("support"))
            for name, w in (("macro avg", False), ("weighted avg", True))]
    return per.select(F.inline(F.array(F.col("c0"), F.col("c1"), *avgs)))


def kmeans_labels(df: DataFrame, cols: Sequence[str], k: int, seed: int = 42, max_iter: int = 100,
                  tol: float = 1e-9, order: str = "sum") -> tuple[DataFrame, list[list[float]], float]:
    """Seeded k-means; labels renumbered 1..k by centre order.

    ``order="sum"`` numbers clusters by ascending coordinate sum (ties:
    lexicographic centre), ``order="first"`` by the first coordinate.
    Returns (rows with ``cluster``, ordered centres, inertia).
    """
    assembler = VectorAssembler(inputCols=list(cols), outputCol="__v")
    data = assembler.transform(df)
    model = KMeans(featuresCol="__v", predictionCol="__k", k=k, seed=seed, maxIter=max_iter, tol=tol).fit(data)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    if order == "first":
        ranked = sorted(range(len(centres)), key=lambda i: (centres[i][0], centres[i]))
    else:
        ranked = sorted(range(len(centres)), key=lambda i: (sum(centres[i]), centres[i]))
    relabel = {old: new + 1 for new, old in enumerate(ranked)}
    mapping = F.create_map(*[x for old, new in relabel.items() for x in (F.lit(old), F.lit(new))])
    out = model.transform(data).withColumn("cluster", mapping[F.col("__k")].cast("int")).drop("__v", "__k")
    return out, [centres[i] for i in ranked], float(model.summary.trainingCost)
