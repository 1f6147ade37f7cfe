"""Top-up (recharge) composition: channel attribution, denomination bands and serving sites.

Top-ups are attributed to the cell that served the subscriber on the load
day, and through the cell dimension to a site. The plan is written so the
largest table is reduced before any wide join: top-ups are summed per
(load day, subscriber, trx day, flag, upstream, band) map-side, location
repeats become a multiplier, and the channel dimension is applied only to
the much smaller per-cell aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlens.functions import channel_attributes, denomination_band, period
from towerlens.functions.channels import DEFAULT_RULES, ChannelRules, source_code
from towerlens.operators.relational import latest_per_key
from towerlens.plans.common import cell_site_pairs, located_days, site_profile
from towerlens.session import cut_lineage, job_dir
from towerlens.sources import read_table, save_table, scan_dates

DEFAULT_START, DEFAULT_END = "2026-12-01", "2026-12-31"
ATTRIBUTES = ("report_group", "report_type", "channel_group", "channel_category", "channel_name")
GROUP_COLUMNS = ("period", "trx_date", *ATTRIBUTES, "denom_band", "cell_key", "site_id")
DIMENSION_TIES = ("source_type", "channel_group", "channel_category", "channel_name", "merchant",
                  "report_type", "report_group")


def channel_latest(channels: DataFrame) -> DataFrame:
    """Newest snapshot row per channel id (ties: first by the attribute columns, NULLs last)."""
    return latest_per_key(channels, "id", "event_date", DIMENSION_TIES)


def attribute_channels(df: DataFrame, channels: DataFrame, rules: ChannelRules = DEFAULT_RULES) -> DataFrame:
    """Add the five channel attributes to rows carrying ``flag`` and ``upstream``.

    The dimension holds one row per channel id, so each row matches at most
    one dimension row on (flag = source code, upstream = id).
    """
    dim = channel_latest(channels).select(
        source_code(F.col("source_type"), rules).alias("__code"), F.col("id").alias("__id"),
        *[F.col(c).alias(f"__dim_{c}") for c in ("report_type", "channel_group", "channel_category",
                                                  "channel_name")])
    joined = df.join(dim, (F.col("flag") == F.col("__code")) & (F.col("upstream") == F.col("__id")), "left")
    attrs = channel_attributes(F.col("flag"), F.col("upstream"), F.col("__dim_report_type"),
                               F.col("__dim_channel_group"), F.col("__dim_channel_category"),
                               F.col("__dim_channel_name"), rules)
    return joined.withColumns(attrs).drop(*[c for c in joined.columns if c.startswith("__")])


def channel_attribution(topups: DataFrame, channels: DataFrame, rules: ChannelRules = DEFAULT_RULES) -> DataFrame:
    """The attributes of every distinct (flag, upstream) pair seen in top-ups."""
    pairs = topups.select("flag", "upstream").distinct()
    return attribute_channels(pairs, channels, rules).select("flag", "upstream", *ATTRIBUTES)


def _located_topups(topups: DataFrame, locations: DataFrame, cells: DataFrame, start, end) -> DataFrame:
    """Top-ups in [start, end] summed per (trx day, flag, upstream, band, cell, site), before attribution."""
    # Dealt out as the join with locations needs them, so that top-ups move once for both.
    pre = (scan_dates(topups, "event_date", start, end)
           .select("event_date", "subscriber_id", "trx_date", "flag", "upstream",
                   denomination_band("denom").alias("denom_band"), "trx", "amount")
           .repartition("subscriber_id", "event_date")
           .groupBy("event_date", "subscriber_id", "trx_date", "flag", "upstream", "denom_band")
           .agg(F.sum("trx").alias("trx"), F.sum("amount").alias("amount")))
    located = pre.join(located_days(locations, start, end), ["subscriber_id", "event_date"], "left")
    sited = located.join(cell_site_pairs(cells, start, end), "cell_key", "left")
    copies = F.coalesce(F.col("copies"), F.lit(1))
    return (sited.groupBy("trx_date", "flag", "upstream", "denom_band", "cell_key", "site_id")
            .agg(F.sum(F.col("trx") * copies).alias("trx"), F.sum(F.col("amount") * copies).alias("amount")))


def recharge_composition(topups: DataFrame, channels: DataFrame, locations: DataFrame, cells: DataFrame,
                         start=DEFAULT_START, end=DEFAULT_END, rules: ChannelRules = DEFAULT_RULES) -> DataFrame:
    """Top-up transactions and value per (month, day, channel attributes, band, cell, site).

    A top-up counts once per location row of its subscriber on its load day
    (unlocated ones keep a NULL cell and site) and once per site of that
    cell. NULL group values are groups of their own.
    """
    per_cell = _located_topups(topups, locations, cells, start, end)
    attributed = attribute_channels(per_cell, channels, rules).withColumn("period", period("trx_date", "yyyy-MM"))
    return (attributed.groupBy(*GROUP_COLUMNS)
            .agg(F.sum("trx").cast("long").alias("total_trx"), F.sum("amount").cast("long").alias("total_amount")))


def site_recharge_mix(composition: DataFrame) -> DataFrame:
    """Per site: top-up value through traditional channels, outlets, the two chains and in total.

    The categories overlap; each is 0 when no row of the site matches it.
    """
    def part(cond):
        return F.sum(F.when(cond, F.col("total_amount")).otherwise(F.lit(0))).cast("long")
    return (composition.where(F.col("site_id").isNotNull()).groupBy("site_id").agg(
        part(F.col("report_group") == "TRADITIONAL").alias("rech_traditional"),
        part(F.col("report_type") == "OUTLET").alias("rech_outlet"),
        part(F.col("channel_name") == "SUMMITMART").alias("rech_chain_a"),
        part(F.col("channel_name") == "DAILYMART").alias("rech_chain_b"),
        F.sum("total_amount").cast("long").alias("total_rech")))


MIX_CATEGORIES = ("rech_traditional", "rech_outlet", "rech_chain_a", "rech_chain_b", "total_rech")


def site_recharge_mix_long(mix: DataFrame) -> DataFrame:
    """One row per (site, category) with the amount and its share of the site total."""
    long = mix.unpivot("site_id", list(MIX_CATEGORIES), "category", "amount")
    total = F.col("total_rech")
    return (long.join(mix.select("site_id", "total_rech"), "site_id")
            .select("site_id", "category", "amount",
                    F.try_divide(F.col("amount").cast("double"), total).alias("share")))


def denomination_mix(topups: DataFrame) -> DataFrame:
    """Monthly top-up count, value and distinct buyers per denomination band, whole history."""
    return (topups.groupBy(period("trx_date", "yyyy-MM").alias("period"),
                           denomination_band("denom").alias("denom_band"))
            .agg(F.sum("trx").cast("long").alias("total_trx"), F.sum("amount").cast("long").alias("total_amount"),
                 F.count_distinct("subscriber_id").alias("subscribers")))


def unlocated_topups(topups: DataFrame, locations: DataFrame, cells: DataFrame,
                     start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per top-up day: rows, rows without a located cell, and located rows without a site."""
    sited_keys = cell_site_pairs(cells, start, end).select("cell_key").distinct().withColumn("__sited", F.lit(True))
    flags = (located_days(locations, start, end).join(sited_keys, "cell_key", "left")
             .groupBy("subscriber_id", "event_date")
             .agg(F.max(F.col("cell_key").isNotNull()).alias("located"),
                  F.max(F.coalesce(F.col("__sited"), F.lit(False))).alias("sited")))
    rows = (scan_dates(topups, "event_date", start, end)
            .groupBy("subscriber_id", "event_date", "trx_date").agg(F.count(F.lit(1)).alias("n")))
    joined = rows.join(flags, ["subscriber_id", "event_date"], "left")
    located = F.coalesce(F.col("located"), F.lit(False))
    sited = F.coalesce(F.col("sited"), F.lit(False))
    return (joined.groupBy("trx_date").agg(
        F.sum("n").cast("long").alias("topup_rows"),
        F.coalesce(F.sum(F.when(~located, F.col("n"))), F.lit(0)).cast("long").alias("unlocated_rows"),
        F.coalesce(F.sum(F.when(located & ~sited, F.col("n"))), F.lit(0)).cast("long").alias("unsited_rows")))


def topup_repeats(topups: DataFrame) -> DataFrame:
    """Complete top-up rows loaded two or more times, with their number of copies."""
    return (topups.groupBy(*topups.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def cell_key_conflicts(cells: DataFrame, start="2026-09-01", end="2026-12-31") -> DataFrame:
    """Cell keys built from several (lac, ci) pairs or mapped to several valid sites in [start, end]."""
    from towerlens.functions import cell_key, is_valid_key
    rows = scan_dates(cells, "event_date", start, end).where(F.col("lac").isNotNull() & F.col("ci").isNotNull())
    return (rows.groupBy(cell_key().alias("cell_key")).agg(
        F.count_distinct("lac", "ci").alias("pairs"),
        F.count_distinct(F.when(is_valid_key("site_id"), F.col("site_id"))).alias("sites"))
        .where((F.col("pairs") > 1) | (F.col("sites") > 1)))


def _recharge_inputs(spark, data_dir):
    return [read_table(spark, data_dir, n) for n in ("topups", "channel_ref", "locations", "cell_ref")]


def build_recharge_composition(spark: SparkSession, data_dir: str, out_path: str,
                               start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Compute the composition for [start, end] and save it as a Parquet table at ``out_path``, replacing an earlier run.

    The computed rows are returned, not the table, which the next run replaces.
    """
    composition = cut_lineage(recharge_composition(*_recharge_inputs(spark, data_dir), start, end))
    save_table(composition, out_path)
    return composition


def run_channel_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_latest(read_table(spark, data_dir, "channel_ref"))


def run_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_attribution(read_table(spark, data_dir, "topups"), read_table(spark, data_dir, "channel_ref"))


def run_recharge_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_recharge_composition(spark, data_dir, job_dir(spark, data_dir, "recharge_composition"))


def run_site_recharge_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return site_recharge_mix(recharge_composition(*_recharge_inputs(spark, data_dir)))


def run_site_recharge_mix_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return site_recharge_mix_long(site_recharge_mix(recharge_composition(*_recharge_inputs(spark, data_dir))))


def run_site_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return site_profile(read_table(spark, data_dir, "cell_ref"), DEFAULT_START, DEFAULT_END)


def run_denomination_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return denomination_mix(read_table(spark, data_dir, "topups"))


def run_unlocated_topups(spark: SparkSession, data_dir: str) -> DataFrame:
    return unlocated_topups(read_table(spark, data_dir, "topups"), read_table(spark, data_dir, "locations"),
                            read_table(spark, data_dir, "cell_ref"))


def run_topup_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return topup_repeats(read_table(spark, data_dir, "topups"))


def run_cell_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cell_key_conflicts(read_table(spark, data_dir, "cell_ref"))
