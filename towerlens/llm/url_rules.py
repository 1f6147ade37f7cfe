"""Allow or block pages by their address: listed rules first, learned ones for the rest.

A listed rule names a host, with its subdomains, and the start of a path.
Learned rules come from labelled pages: FP-growth finds combinations of
address tokens that are frequent among them, and those that nearly always come
with a bad label become rules, unless a part of the combination is as sure.
Addresses meet rules through an inverted index: a rule is filed under its
rarest token only.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlens.session import cut_lineage
from towerlens.sources import read_table

# (host, start of the path, verdict)
LISTED = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
BAD = "bad page"
MIN_BAD_PAGES = 20   # behind every learned rule, whatever the size of the table
MIN_CONFIDENCE = 0.8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path; both are empty for a null address or one without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    return F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def listed_rule(host: Column, path: Column, rules=LISTED) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null."""
    found = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                    F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
             for h, p, v in sorted(rules, key=lambda r: -len(r[0] + r[1]))]
    return F.coalesce(*found)


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens of an address: labels of the host, segments of the path without numbers, and parameter names."""
    named = lambda kind, items: F.transform(items, lambda x: F.concat(F.lit(kind), x))
    segments = F.filter(F.split(path, "/"), lambda x: (x != "") & ~x.rlike("[0-9]"))
    names = F.regexp_extract_all(url, F.lit("[?&]([^=&#]+)="), F.lit(1))
    return F.array_distinct(F.concat(named("host:", F.filter(F.split(host, r"\."), lambda x: x != "")),
                                     named("path:", segments), named("name:", F.coalesce(names, F.array()))))


def token_classes(baskets: DataFrame, min_bad: int, min_confidence: float) -> DataFrame:
    """(token, class, sure) of the tokens that ``min_bad`` bad pages or more have; others can't be part of a rule.

    Tokens that occur on the same pages throughout share a class, named by the
    first of them. ``sure`` tokens mark bad pages by themselves. The pages of a
    token are compared by their number and two 64-bit sums.
    """
    page = [F.xxhash64(F.lit(seed), "page") for seed in (1, 2)]
    of_token = (baskets.select(F.explode("tokens").alias("token"), "bad", *[h.alias(f"h{i}") for i, h in enumerate(page)])
                .groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.count_if("bad").alias("n_bad"), F.bit_xor("h0").alias("a"), F.bit_xor("h1").alias("b"))
                .where(F.col("n_bad") >= min_bad))
    first = of_token.groupBy("n", "a", "b").agg(F.min("token").alias("class"))
    return of_token.join(first, ["n", "a", "b"]).select("token", "class", (F.col("n_bad") >= min_confidence * F.col("n")).alias("sure"))


def matches(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows of ``baskets`` (basket, tokens) for which all tokens of a rule (antecedent) occur; each rule is filed under its rarest token."""
    parts = rules.withColumn("token", F.explode("antecedent"))
    counts = baskets.select(F.explode("tokens").alias("token")).groupBy("token").count()
    filed = parts.join(counts, "token").groupBy("antecedent").agg(F.min_by("token", "count").alias("token"))
    return (baskets.withColumn("token", F.explode("tokens")).join(filed, "token")
            .where(F.size(F.array_except("antecedent", "tokens")) == 0).drop("token"))


def as_classes(baskets: DataFrame, key: str, classes: DataFrame) -> DataFrame:
    """(key, tokens) with the tokens of each basket replaced by their classes; tokens without one are left out."""
    return (baskets.select(key, F.explode("tokens").alias("token")).join(classes, "token")
            .groupBy(key).agg(F.collect_set("class").alias("tokens")))


def learn_rules(baskets: DataFrame, min_bad: int = MIN_BAD_PAGES, min_confidence: float = MIN_CONFIDENCE) -> tuple[DataFrame, DataFrame]:
    """Rules (antecedent) that mark bad pages, as combinations of token classes, and the classes (token, class).

    ``baskets`` has ``page``, ``tokens`` and a boolean ``bad`` for every
    labelled page. A rule needs ``min_bad`` bad pages, however many pages are
    labelled. Tokens that are sure by themselves are rules; FP-growth looks for
    combinations of the others only, as a sure token adds nothing to one.
    """
    baskets = cut_lineage(baskets)
    classes = cut_lineage(token_classes(baskets, min_bad, min_confidence))
    single = classes.where("sure").select(F.array("class").alias("antecedent")).distinct()
    # A page without any of these tokens can't be part of a combination.
    items = as_classes(baskets, "page", classes.where("not sure")).join(baskets.select("page", "bad"), "page")
    items = cut_lineage(items.select(F.when(F.col("bad"), F.array_append("tokens", F.lit(BAD))).otherwise(F.col("tokens")).alias("items")))
    pages = items.count()
    if pages < min_bad:
        return single, classes
    # the share is rounded up to whole pages; half a page less keeps it from ending one too high
    model = FPGrowth(itemsCol="items", minSupport=(min_bad - 0.5) / pages, minConfidence=min_confidence).fit(items)
    mined = model.associationRules.where(F.col("consequent")[0] == BAD).select("antecedent")
    return cut_lineage(single.unionByName(mined)), classes


def judge_urls(pages: DataFrame, labels: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``labels`` (doc_id, quality, toxic) mark a page as bad if it is of low
    quality or toxic; unlabelled pages teach nothing. Pages that no listed
    rule fits are blocked by a learned rule and allowed otherwise. Learned
    rules see each distinct address once. Input columns with the names of
    results are replaced.
    """
    pages = pages.drop(*[c for c in ("host", "path", "rule", "verdict") if c not in (id_col, url_col)])
    marked = (labels.where("doc_id is not null").groupBy("doc_id")
              .agg(F.max((F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)).alias("bad")))
    host, path = url_parts(F.col(url_col))
    known = pages.select(F.col(id_col).alias("id"), url_tokens(F.col(url_col), host, path).alias("tokens"))
    labelled = known.join(marked, F.col("id") == F.col("doc_id")).where("tokens is not null")
    rules, classes = learn_rules(labelled.select(F.monotonically_increasing_id().alias("page"), "tokens", "bad"))
    urls = (pages.where(F.col(url_col).isNotNull()).groupBy(F.col(url_col).alias("basket")).agg(F.lit(1))
            .select("basket", url_tokens(F.col("basket"), *url_parts(F.col("basket"))).alias("tokens")))
    blocked = matches(as_classes(urls, "basket", classes), rules).select(F.col("basket").alias("__url")).distinct()
    listed = listed_rule(F.col("host"), F.col("path"))
    return (pages.withColumns({"host": host, "path": path}).withColumn("__listed", listed)
            .join(blocked, F.col(url_col) == F.col("__url"), "left")
            .withColumn("rule", F.col("__listed.rule"))
            .withColumn("verdict", F.coalesce("__listed.verdict", F.when(F.col("__url").isNotNull(), "block").otherwise("allow")))
            .drop("__listed", "__url"))


def run_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with the rule that fits its address and the verdict."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, read_table(spark, data_dir, "labels")).select("page_id", "host", "path", "rule", "verdict")
