"""Campaign against lapsing: who is likely to stop buying, and what to offer them where they usually are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlens.functions import month_window
from towerlens.operators.boosting import BoostedTrees, grow_while_better
from towerlens.operators.models import roc_auc
from towerlens.plans.common import cell_site_pairs
from towerlens.plans.lapse_panel import MEASURES, subscriber_lapse_panel, usual_place
from towerlens.plans.next_month import run_next_month_reorders
from towerlens.session import cut_lineage, job_dir
from towerlens.sources import read_table, write_monthly

# The month after each panel's: one to learn from, one to judge the model, and the coming one.
LEARNED, JUDGED, COMING = "2026-11-01", "2026-12-01", "2027-01-01"
# The panel's third month is left out: the first panel has no complete one.
INPUTS = [f"m{m}_{c}" for m in (0, 1) for c in MEASURES]


def fit_lapse(panel: DataFrame, seed: int = 42) -> BoostedTrees:
    """Boosted trees for ``lapse``; every fifth subscriber, by hash, decides when to stop growing."""
    judge = F.pmod(F.xxhash64(F.lit(seed), F.col("subscriber_id")), F.lit(5)) == 0
    rows = cut_lineage(panel.select(*INPUTS, "lapse", judge.alias("__judge")))
    model = BoostedTrees(INPUTS, rate=0.1, depth=3, seed=seed)
    grow_while_better(model, rows.where("not __judge"), rows.where("__judge"), "lapse", max_rounds=60)
    return model


def lapse_campaign(purchases: DataFrame, topups: DataFrame, locations: DataFrame, cells: DataFrame, offers: DataFrame) -> DataFrame:
    """Every buyer of the judged and the last month with their probability to stop, usual site and offer.

    ``offers`` has the packages of each (period, site_id) by ``rank``. The
    coming month isn't known, so its label is null. The model learns from a
    panel that ends before the judged month's successor begins.
    """
    model = fit_lapse(subscriber_lapse_panel(purchases, topups, locations, cells, LEARNED))
    found = []
    for following in (JUDGED, COMING):
        start, end = month_window(following, 1)
        panel = subscriber_lapse_panel(purchases, topups, locations, cells, following)
        site = usual_place(locations, cell_site_pairs(cells, start, end), "site_id", start, end)
        rows = panel.join(site.withColumnRenamed("site_id", "home_site"), "subscriber_id", "left")
        label = F.col("lapse") if following != COMING else F.lit(None).cast("int")
        found.append(rows.select(F.lit(start.strftime("%Y%m")).alias("period"), "subscriber_id", label.alias("lapse"), "home_site", *INPUTS))
    best = offers.where("rank = 1").select("period", F.col("site_id").alias("home_site"), F.col("package_id").alias("offer"))
    scored = model.predict(found[0].unionByName(found[1]), "lapse_prob")
    return scored.join(best, ["period", "home_site"], "left").select(
        "period", "subscriber_id", "lapse", "lapse_prob", "home_site", "offer")


def run_lapse_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the campaign, export that of the coming month, and report the AUC that the model reaches on the judged one."""
    tables = [read_table(spark, data_dir, n) for n in ("package_buys", "topups", "locations", "cell_ref")]
    campaign = cut_lineage(lapse_campaign(*tables, run_next_month_reorders(spark, data_dir)))
    folder = job_dir(spark, data_dir, "lapse_campaign")
    judged, last = (month_window(m, 1)[0].strftime("%Y%m") for m in (JUDGED, COMING))
    write_monthly(campaign.where(F.col("period") == last).drop("lapse"), folder, "campaign", month_window(COMING, 0)[0].strftime("%Y%m"))
    write_monthly(roc_auc(campaign.where(F.col("period") == judged), "lapse", "lapse_prob"), folder, "auc", judged)
    return campaign
