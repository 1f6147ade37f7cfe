"""Reading corpus tables and identifying their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlens.sources import read_table

# One word: a run of anything but a space and the control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """64-bit key of a row's id and text.

    Rows that repeat both share the key, which is what jobs that join results
    back to documents want: equal rows get equal results.
    """
    return F.xxhash64(F.lit(1), F.col(id_col), F.lit(2), F.col(text_col))
