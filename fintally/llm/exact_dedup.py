"""Exact duplicates: texts that are equal once runs of white space are folded."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def folded_text(text: Column) -> Column:
    """Text with each run of ASCII white space replaced by one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per input row: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Rows are grouped by a 128-bit content hash together with the text itself, so
    Spark compares the bytes of rows whose hashes agree and a hash collision
    never merges two texts. Equal texts meet in each map task first: a text that
    makes up a third of the table reaches the shuffle as one row per task.

    The smallest id of a group stays. NULL texts are empty texts; NULL ids never
    win over others. Rows that repeat both the id and the text are all reported,
    with the same answer. Other columns of ``docs`` are not looked at.
    """
    hashed = (docs.select(F.col(id_col), folded_text(F.col(text_col)).alias("_text"))
              .select(id_col, "_text", F.unhex(content_hash(F.col("_text"))).alias("_hash")))
    groups = (hashed.groupBy("_hash", "_text")
              .agg(F.min(id_col).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("_hash", F.sha2("_text", 256).alias("text_sha256"), "keep_id", "group_size"))
    members = hashed.select(id_col, "_hash", F.sha2("_text", 256).alias("text_sha256"))
    return (members.join(groups, ["_hash", "text_sha256"])
            .select(id_col, "keep_id", "group_size",
                    F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
