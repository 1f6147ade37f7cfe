"""Subscriber panel: profiling, cleaning, features and the summaries used for lapse modelling.

A panel record describes one subscriber over three months: m0 (the month
whose app purchases define lapse) and the two months before it, m1 and m2.
Lapse means buying through the app in m0 and not in the following month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlens.functions import row_mean
from towerlens.operators.clean import double_columns, drop_matching, fill_missing, nan_to_null
from towerlens.operators.relational import dedupe, with_constants
from towerlens.operators.sampling import sample_exact, split_exact, undersample
from towerlens.operators.stats import correlation_matrix, describe, histogram, profile
from towerlens.session import cut_lineage
from towerlens.sources import read_table

KEY_COLUMNS = ("row_id", "id")
SENTINEL_TENURE = 9320.0

# The 27 model features, in model order.
FEATURES = (
    "tenure", "m0_arpu_digital", "m0_app_rev", "m0_app_trx", "m0_app_recharge", "m0_app_recharge_trx",
    "m0_rev_voice", "m0_trx_voice", "m0_dur_voice", "m0_vol_broadband",
    "m0_rev_others", "m1_rev_others", "m2_rev_others",
    "d10_arpu_digital", "d10_app_rev", "d10_app_trx", "d10_app_recharge", "d10_app_recharge_trx",
    "d10_rev_voice", "d10_trx_voice", "d10_dur_voice", "d10_vol_broadband",
    "d21_arpu_digital", "d21_rev_voice", "d21_trx_voice", "d21_dur_voice", "city_lapse_rate",
)
CURRENT_MEASURES = ("arpu_digital", "app_rev", "app_trx", "app_recharge", "app_recharge_trx", "rev_voice",
                    "trx_voice", "dur_voice", "vol_broadband")
EARLIER_DELTAS = ("arpu_digital", "rev_voice", "trx_voice", "dur_voice")
# Measures of the two segmentations: min-max scaled, and standardized for PCA.
SCALED_MEASURES = ("m0_vol_broadband", "m0_app_rev", "m0_app_trx", "m0_trx_voice", "m0_dur_voice",
                   "m0_arpu_digital", "m0_app_recharge_trx")
STANDARDIZED_MEASURES = ("m0_arpu_digital", "m0_rev_voice", "m0_vol_broadband", "m0_app_rev", "m0_app_trx",
                         "m0_dur_voice", "m0_app_recharge_trx")
TWO_MONTH_MEASURES = ("vol_broadband", "app_rev", "app_trx", "dur_voice", "trx_voice", "arpu_digital",
                      "app_recharge_trx")


def value_columns(panel: DataFrame) -> list[str]:
    return [c for c in panel.columns if c not in KEY_COLUMNS]


def clean_subscribers(panel: DataFrame) -> DataFrame:
    """Remove repeated and implausible records, rule by rule.

    1. Among records equal in every value column keep the smallest row_id.
    2. Drop records without tenure or city, then fill missing numbers with 0
       and missing text with '0' (NaN is missing).
    3. Drop the sentinel tenure 9320.
    4. Keep non-negative digital revenue in all months and non-negative m2 revenue.
    5. Drop stayers without revenue in the following 30 days.
    6. Drop lapsers without m0 app revenue.
    7. Drop zero-tenure records with revenue in m1 or m2.
    """
    p = nan_to_null(panel)
    p = dedupe(p, value_columns(p), ["row_id"])
    p = p.where(F.col("tenure").isNotNull() & F.col("city").isNotNull())
    p = fill_missing(p, 0, "0")
    p = p.where(F.col("tenure") != SENTINEL_TENURE)
    p = p.where((F.col("m0_arpu_digital") >= 0) & (F.col("m1_arpu_digital") >= 0)
                & (F.col("m2_arpu_digital") >= 0) & (F.col("m2_arpu_all") >= 0))
    p = drop_matching(p, (F.col("lapse") == 0) & (F.col("arpu_30d_after") == 0))
    p = drop_matching(p, (F.col("lapse") == 1) & (F.col("m0_app_rev") == 0))
    p = drop_matching(p, (F.col("tenure") == 0) & ((F.col("m1_arpu_all") > 0) | (F.col("m2_arpu_all") > 0)))
    return p.select(*panel.columns)


def panel_duplicates(panel: DataFrame) -> DataFrame:
    """Records whose values repeat a record with a smaller row_id (NULL = NULL, NaN = NaN)."""
    values = value_columns(panel)
    firsts = panel.groupBy(*values).agg(F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("__n"))
    firsts = firsts.where(F.col("__n") > 1).drop("__n")
    cond = [panel[c].eqNullSafe(firsts[c]) for c in values]
    return (panel.join(firsts, cond).where(panel["row_id"] > F.col("first_row_id"))
            .select(panel["row_id"], panel["id"], F.col("first_row_id")))


def panel_profile(panel: DataFrame) -> DataFrame:
    return profile(panel)


def panel_describe(panel: DataFrame) -> DataFrame:
    return describe(panel, double_columns(panel))


def tenure_histogram(panel: DataFrame, bins: int = 10) -> DataFrame:
    return histogram(panel, "tenure", bins)


def two_month_means(panel: DataFrame) -> DataFrame:
    """Mean of m0 and m1 per measure over the present (non-NULL, non-NaN) values."""
    return panel.select("row_id", *[row_mean([f"m0_{m}", f"m1_{m}"]).alias(f"avg_{m}") for m in TWO_MONTH_MEASURES])


def approx_panel_quantiles(panel: DataFrame, probs=(0.1, 0.25, 0.5, 0.75, 0.9), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of every double column in one pass (rank error at most n / accuracy)."""
    cols = double_columns(panel)
    clean = nan_to_null(panel, cols)
    wide = clean.agg(*[F.percentile_approx(c, list(probs), accuracy).alias(c) for c in cols])
    entries = [F.struct(F.lit(c).alias("measure"), F.lit(float(p)).alias("p"), F.col(c)[i].alias("value"))
               for c in cols for i, p in enumerate(probs)]
    return wide.select(F.inline(F.array(*entries)))


def lapse_class_balance(panel: DataFrame, clean: DataFrame) -> DataFrame:
    def stage(df, name):
        return df.agg(F.lit(name).alias("stage"), F.count(F.lit(1)).alias("rows"),
                      F.count_if(F.col("lapse") == 1).alias("lapsers"),
                      F.count_if(F.col("lapse") == 0).alias("stayers"))
    out = stage(panel, "raw").unionByName(stage(clean, "clean"))
    return out.select("stage", "rows", "lapsers", "stayers",
                      F.try_divide(F.col("lapsers").cast("double"), F.col("rows")).alias("lapse_share"),
                      F.try_divide(F.col("lapsers").cast("double"), F.col("stayers")).alias("ratio"))


def audit_rules(clean: DataFrame) -> DataFrame:
    """Records whose revenue components exceed the month's total revenue, per rule and for any rule."""
    def total(m):
        return F.col(f"m{m}_arpu_all")
    rules = {}
    for m in (0, 1, 2):
        rules[f"m{m}_rev_voice"] = F.col(f"m{m}_rev_voice") > total(m)
        rules[f"m{m}_rev_sms"] = F.col(f"m{m}_rev_sms") > total(m)
    for m in (0, 1):
        rules[f"m{m}_app_rev"] = F.col(f"m{m}_app_rev") > total(m)
    for m in (0, 1):
        rules[f"m{m}_sum"] = (F.col(f"m{m}_rev_voice") + F.col(f"m{m}_rev_sms") + F.col(f"m{m}_app_rev")) > total(m)
    rules["m2_sum"] = (F.col("m2_rev_voice") + F.col("m2_rev_sms")) > total(2)
    any_rule = None
    for cond in rules.values():
        any_rule = cond if any_rule is None else any_rule | cond
    rules["any"] = any_rule
    wide = clean.agg(F.count(F.lit(1)).alias("__rows"),
                     *[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in rules.items()])
    return wide.select(F.inline(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("broken"),
                                                   F.col("__rows").alias("rows")) for n in rules])))


def city_lapse_rate(clean: DataFrame) -> DataFrame:
    """Unsmoothed lapse share per city."""
    return (clean.groupBy("city").agg(F.count(F.lit(1)).alias("records"),
                                      F.sum("lapse").cast("long").alias("lapses"))
            .withColumn("rate", F.col("lapses") / F.col("records")))


def feature_columns(df: DataFrame) -> DataFrame:
    """The derived feature expressions on a zero-filled panel (city rate excluded)."""
    exprs = {}
    for m in (0, 1):
        exprs[f"m{m}_rev_others"] = (F.col(f"m{m}_arpu_all") - F.col(f"m{m}_arpu_digital") - F.col(f"m{m}_app_rev")
                                     - F.col(f"m{m}_rev_sms") - F.col(f"m{m}_rev_voice"))
    exprs["m2_rev_others"] = (F.col("m2_arpu_all") - F.col("m2_arpu_digital") - F.col("m2_rev_sms")
                              - F.col("m2_rev_voice"))
    for x in CURRENT_MEASURES:
        exprs[f"d10_{x}"] = F.col(f"m1_{x}") - F.col(f"m0_{x}")
    for x in EARLIER_DELTAS:
        exprs[f"d21_{x}"] = F.col(f"m2_{x}") - F.col(f"m1_{x}")
    return df.withColumns(exprs)


def lapse_features(clean: DataFrame, rates: DataFrame | None = None) -> DataFrame:
    """The 27 model features and the label per record.

    ``rates`` (city, rate) defaults to the rates of ``clean`` itself; cities
    without a rate get 0.
    """
    rates = city_lapse_rate(clean) if rates is None else rates
    with_rate = (feature_columns(clean)
                 .join(rates.select("city", F.col("rate").alias("city_lapse_rate")), "city", "left")
                 .withColumn("city_lapse_rate", F.coalesce("city_lapse_rate", F.lit(0.0))))
    return with_rate.select("row_id", "lapse", *[F.col(c).cast("double").alias(c) for c in FEATURES])


def panel_correlation(features: DataFrame) -> DataFrame:
    return correlation_matrix(features, [*FEATURES, "lapse"])


def min_max_scaled(df: DataFrame, cols=SCALED_MEASURES, prefix: str = "s_") -> DataFrame:
    """``(x - min) / (max - min)`` per column over all rows, 0 for a constant column."""
    st = df.agg(*[F.struct(F.min(c).alias("lo"), F.max(c).alias("hi")).alias(c) for c in cols])
    b = F.col("__range")
    return with_constants(df, st, "__range").select("row_id", *[
        F.when(b[c]["hi"] > b[c]["lo"], (F.col(c) - b[c]["lo"]) / (b[c]["hi"] - b[c]["lo"]))
        .otherwise(F.lit(0.0)).alias(f"{prefix}{c}") for c in cols])


def standardized(df: DataFrame, cols=STANDARDIZED_MEASURES, prefix: str = "z_") -> DataFrame:
    """Z-scores with the population standard deviation, 0 for a constant column."""
    st = df.agg(*[F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("sd")).alias(c) for c in cols])
    b = F.col("__moments")
    return with_constants(df, st, "__moments").select("row_id", *[
        F.when(b[c]["sd"] > 0, (F.col(c) - b[c]["mean"]) / b[c]["sd"]).otherwise(F.lit(0.0)).alias(f"{prefix}{c}")
        for c in cols])


def exact_sample_tenth(clean: DataFrame, seed: int = 42) -> DataFrame:
    return sample_exact(cut_lineage(clean.select("row_id")), 0.1, ["row_id"], seed)


def lapse_training_sample(clean: DataFrame, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """All lapsers plus as many stayers, split exactly into train and test by seeded hash order."""
    kept = cut_lineage(undersample(cut_lineage(clean.select("row_id", "lapse")), "lapse", ["row_id"], seed))
    return split_exact(kept, test_fraction, ["row_id"], seed + 1).select("row_id", "lapse", "split")


def _panel(spark, data_dir):
    return read_table(spark, data_dir, "subscriber_panel")


def _clean(spark, data_dir):
    return clean_subscribers(_panel(spark, data_dir))


def run_panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_profile(_panel(spark, data_dir))


def run_panel_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_duplicates(_panel(spark, data_dir))


def run_clean_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir)


def run_panel_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_rules(_clean(spark, data_dir))


def run_lapse_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return lapse_features(_clean(spark, data_dir))


def run_city_lapse_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_lapse_rate(_clean(spark, data_dir))


def run_lapse_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = _panel(spark, data_dir)
    return lapse_class_balance(panel, clean_subscribers(panel))


def run_panel_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_correlation(lapse_features(_clean(spark, data_dir)))


def run_panel_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_describe(_panel(spark, data_dir))


def run_tenure_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return tenure_histogram(_panel(spark, data_dir))


def run_two_month_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return two_month_means(_panel(spark, data_dir))


def run_approx_panel_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_panel_quantiles(_panel(spark, data_dir))


def run_min_max_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return min_max_scaled(_clean(spark, data_dir))


def run_standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardized(_clean(spark, data_dir))


def run_exact_sample_tenth(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_sample_tenth(_clean(spark, data_dir))


def run_lapse_training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return lapse_training_sample(_clean(spark, data_dir))
