"""Exact copies of documents, found by progressive refinement.

Rows are grouped by length and by the hash of a short prefix first. Only rows
whose group has another member are hashed in full, and only these are grouped
by that hash; all other texts never leave their task.

The groups that have several members are handed to the tasks as a bitmap of
fixed size. A pair that meets another one in the bitmap is merely hashed in
full for nothing, so results do not depend on the size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlens.llm.corpus import documents

PREFIX_CHARS = 256
# 2^23 bits: the broadcast bitmap holds 256 rows of 4 KiB, whatever the size of the table.
BITMAP_BITS = 1 << 23
# Parts over which the rows of one text are spread when its group is joined back.
GROUP_PARTS = 64


def _repeated_slots(slots: Column, pairs: DataFrame) -> DataFrame:
    """Bitmap rows (part, bits) with a bit for the slot of each of the ``pairs``."""
    return (pairs.select(slots.alias("slot"))
            .groupBy(F.bitmap_bucket_number("slot").alias("__part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("__bits")))


def _candidates(docs: DataFrame, text: Column) -> tuple[DataFrame, DataFrame]:
    """``docs`` split into rows that may have a copy, with ``__full`` (their SHA-256), and rows that have none."""
    size, prefix = F.octet_length(text), F.xxhash64(F.substring(text, 1, PREFIX_CHARS))
    pairs = docs.select(size.alias("size"), prefix.alias("prefix")).groupBy("size", "prefix").count()
    slot = lambda a, b: F.pmod(F.xxhash64(a, b), F.lit(BITMAP_BITS))
    marks = _repeated_slots(slot("size", "prefix"), pairs.where("count > 1"))
    keyed = docs.withColumn("__slot", slot(size, prefix)).withColumn("__part", F.bitmap_bucket_number("__slot"))
    at = F.bitmap_bit_position("__slot")
    byte = F.conv(F.hex(F.substring("__bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    marked = (keyed.join(F.broadcast(marks), "__part", "left").withColumn("__again", is_set)
              .drop("__slot", "__part", "__bits"))
    return (marked.where("__again").drop("__again").withColumn("__full", F.unhex(F.sha2(text, 256))),
            marked.where("not __again").drop("__again"))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``keep_id``, ``group_size`` and ``kept``.

    Texts are copies if they are identical; null counts as empty. Of equal
    texts the row with the largest id is kept (null ids come last). Rows that
    repeat that id as well are all marked as kept. Input columns with the
    names of results are replaced.
    """
    docs = docs.drop(*[c for c in ("keep_id", "group_size", "kept") if c != id_col])
    again, single = _candidates(docs, F.coalesce(F.col(text_col), F.lit("")))
    # One text may hold a third of all rows: its group is copied to each part that has some of them.
    again = again.withColumn("__part", F.pmod(F.xxhash64(id_col), F.lit(GROUP_PARTS)))
    groups = (again.groupBy("__full")
              .agg(F.max(id_col).alias("keep_id"), F.count(F.lit(1)).alias("group_size"), F.collect_set("__part").alias("__parts"))
              .withColumn("__part", F.explode("__parts")).drop("__parts"))
    repeated = (again.join(groups, ["__full", "__part"]).drop("__full", "__part")
                .withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id"))))
    return repeated.unionByName(single.withColumns({
        "keep_id": F.col(id_col), "group_size": F.lit(1).cast("long"), "kept": F.lit(True)}))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with exactly one row of each distinct text: the one with the largest id.

    Of rows that repeat the largest id as well, one stays.
    """
    again, single = _candidates(docs, F.coalesce(F.col(text_col), F.lit("")))
    groups = again.groupBy("__full").agg(F.max(id_col).alias("__keep"))
    kept = again.join(groups, "__full").where(F.col(id_col).eqNullSafe(F.col("__keep"))).dropDuplicates(["__full"])
    return kept.select(*docs.columns).unionByName(single.select(*docs.columns))


def run_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the id that stands for its text, the number of copies and the text's SHA-256."""
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, data_dir).select("doc_id", "text", F.sha2(text, 256).alias("text_sha256"))
    return mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
