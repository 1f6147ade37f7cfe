"""Quality rules for documents and for the hosts they come from.

Every text is measured with Spark's own functions, in one pass without a
shuffle. Failures of each rule are then counted by host, and the host's
failure rate is shrunk towards the rate of all hosts: a beta distribution is
fitted to the hosts' rates and serves as prior, so that a host with a few bad
documents is not judged by them alone. A host whose shrunk rate for any rule
is above the limit loses all its documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlens.llm.corpus import WORD, documents
from towerlens.session import cut_lineage, export_dir

SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PCT = 50
WINDOW = 3
# Rules that count against a host besides those that reject a document.
MAX_SYMBOLS_PER_WORD = 0.1
MAX_REPEATED_LINES_PCT = 30
WORD_CHARS = (2, 15)
MAX_HOST_RATE = 0.5
# Up to so many rejected hosts are sent to every task; beyond it, documents are joined to them by host.
BROADCAST_HOSTS = 200_000
# The prior counts as at least and at most so many documents.
PRIOR_DOCS = (10.0, 1000.0)
RULES = ("short", "repetitive", "symbols", "lines", "word_length")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body's lambdas use it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column, window: int) -> Column:
    """Number of words inside windows that occur twice or more in ``words``.

    Windows are compared by 64-bit hash. Where some repeat, (hash, position)
    pairs are sorted so that equal windows are neighbours; their positions,
    sorted again, each add the words up to the next one, at most ``window``.
    """
    def count(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        at = lambda p: F.filter(p, lambda x, i: (
            (i > 0) & (F.get(p, i - 1)["h"] == x["h"])) | F.coalesce(F.get(p, i + 1)["h"] == x["h"], F.lit(False)))
        places = _let(pairs, lambda p: F.sort_array(F.transform(at(p), lambda x: x["i"])))
        covered = _let(places, lambda s: F.aggregate(
            F.transform(s, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(s, i + 1) - x, F.lit(window)))),
            F.lit(0).cast("long"), lambda total, n: total + n))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(covered)

    windows = lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - window),
                                    lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(window)]))
    return F.when(F.size(words) < window, F.lit(0).cast("long")).otherwise(_let(windows(words), count))


def measures(text: Column) -> Column:
    """Struct of a text's counts; a null text counts as empty.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier
    one) and ``n_repeat_words`` (words in 3-word windows that occur twice or
    more, the first time included).
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    counts = _let(lines, lambda x: F.struct(F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x))).alias("again")))
    words = F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1))
    of_words = lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w, WINDOW).alias("n_repeat_words"))
    return _let(F.struct(_let(words, of_words).alias("w"), counts.alias("l")), lambda x: F.struct(
        x["w"]["n_words"].alias("n_words"), x["w"]["word_chars"].alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        x["l"]["all"].cast("long").alias("n_lines"), x["l"]["again"].cast("long").alias("n_dup_lines"),
        x["w"]["n_repeat_words"].alias("n_repeat_words")))


def _failures(m: str) -> dict[str, Column]:
    words = F.col(f"{m}.n_words")
    return {
        "short": words < MIN_WORDS,
        "repetitive": 100 * F.col(f"{m}.n_repeat_words") > MAX_REPEATED_PCT * words,
        "symbols": F.col(f"{m}.n_symbols") > MAX_SYMBOLS_PER_WORD * words,
        "lines": 100 * F.col(f"{m}.n_dup_lines") > MAX_REPEATED_LINES_PCT * F.col(f"{m}.n_lines"),
        "word_length": ~F.col(f"{m}.word_chars").between(WORD_CHARS[0] * words, WORD_CHARS[1] * words),
    }


def host_verdicts(judged: DataFrame, host_col: str) -> DataFrame:
    """(__host, __host_rejected) from rows with a boolean column ``__fail_<rule>`` per rule.

    For each rule, mean m and variance v of the hosts' failure rates give the
    prior Beta(m k, (1 - m) k) with k = m (1 - m) / v - 1, held within
    ``PRIOR_DOCS``. Rows without a host are passed over: they have no verdict.
    """
    hosts = (judged.where(F.col(host_col).isNotNull()).groupBy(F.col(host_col).alias("__host"))
             .agg(F.count(F.lit(1)).alias("n"), *[F.count_if(f"__fail_{r}").alias(r) for r in RULES]))
    prior = hosts.agg(*[f(F.col(r) / F.col("n")).alias(f"{k}_{r}")
                        for r in RULES for k, f in (("mean", F.avg), ("var", F.var_pop))])

    def rate(rule: str) -> Column:
        mean, var = F.col(f"mean_{rule}"), F.col(f"var_{rule}")
        low, high = map(F.lit, PRIOR_DOCS)
        weight = F.least(high, F.greatest(low, F.coalesce(F.try_divide(mean * (1 - mean), var) - 1, high)))
        return (F.col(rule) + mean * weight) / (F.col("n") + weight)

    # the prior is one row
    return (hosts.join(F.broadcast(prior), F.lit(True))
            .select("__host", (F.greatest(*map(rate, RULES)) > MAX_HOST_RATE).alias("__host_rejected")))


def _judged(docs: DataFrame, host_col: str) -> DataFrame:
    """``docs``, which have their measures in ``__m``, with ``__failed`` and ``__kept``.

    ``docs`` is read twice and should be stored.
    """
    failures = {f"__fail_{r}": c for r, c in _failures("__m").items()}
    hosts = host_verdicts(docs.select(F.col(host_col), *[c.alias(n) for n, c in failures.items()]), host_col)
    rejected = cut_lineage(hosts.where("__host_rejected").select("__host"))
    if rejected.count() <= BROADCAST_HOSTS:
        rejected = F.broadcast(rejected)
    # Beyond that, Spark splits the documents of a large host when it joins them.
    failed = failures["__fail_short"] | failures["__fail_repetitive"]
    return (docs.join(rejected, F.col(host_col) == F.col("__host"), "left")
            .withColumns({"__failed": failed, "__kept": ~failed & F.col("__host").isNull()}).drop("__host"))


def keep_good(docs: DataFrame, host_col: str = "source", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that the text and host rules keep, with all their columns as they were.

    Documents without a host are judged by their text alone.
    """
    # Every text is measured once, and written with its counts.
    path = export_dir(docs.sparkSession, "measured")
    docs.withColumn("__m", measures(F.col(text_col))).write.parquet(path)
    return _judged(docs.sparkSession.read.parquet(path), host_col).where("__kept").select(*docs.columns)


def judge(docs: DataFrame, id_col: str = "doc_id", host_col: str = "source", text_col: str = "text") -> DataFrame:
    """Id of every row of ``docs`` with the counts of :func:`measures`, ``base_failed`` and ``kept``.

    ``base_failed`` rejects short texts and texts that mostly repeat
    themselves. ``kept`` is false for these and for all documents of a
    rejected host. Documents without a host are judged by their text alone.
    """
    measured = cut_lineage(docs.select(F.col(id_col), F.col(host_col).alias("__at"), measures(F.col(text_col)).alias("__m")))
    return _judged(measured, "__at").select(id_col, "__m.*", F.col("__failed").alias("base_failed"), F.col("__kept").alias("kept"))


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its counts and the verdict of the text and host rules."""
    return judge(documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
