"""Keeping the shop's customer table: who is entered twice, and what every record said before.

Records of one customer are found by a similarity join that never compares all records: two texts that differ by a few
edits share at least one of their rarest short pieces, so only records with a rare piece of the name and one of the
address in common meet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fintally.functions import strip_ws
from fintally.functions.columns import WHITE_SPACE_CHARS
from fintally.operators.graphs import connected_components
from fintally.sources.tables import materialize

MAX_EDITS = 2
PIECE_CHARS = 3
#: An edit changes at most this many pieces of a text.
CHANGED = MAX_EDITS * PIECE_CHARS


def comparable_text(text: Column) -> Column:
    """Lower case, with single spaces inside and none at the ends."""
    return F.regexp_replace(F.lower(strip_ws(text)), f"[{WHITE_SPACE_CHARS}]+", " ")


def _without_one(texts: Column) -> Column:
    """Every text, and every text that one deleted character makes of it."""
    return F.array_distinct(F.concat(texts, F.flatten(F.transform(texts, lambda t: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))),
        lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))))))


def _edits_to_change(places: Column) -> Column:
    """How many edits it takes at least to change all pieces that start at the given places of a text."""
    none = F.struct(F.lit(0).alias("edits"), F.lit(0).alias("reached"))
    return F.aggregate(F.array_sort(places), none, lambda done, place: F.when(place > done.reached, F.struct(
        (done.edits + 1).alias("edits"), (place + PIECE_CHARS - 1).alias("reached"))).otherwise(done)).edits


def _shared_keys(texts: DataFrame, column: str) -> DataFrame:
    """``(text, keys)`` for each different text of a column; texts within ``MAX_EDITS`` edits share a key.

    The keys are the rarest pieces, as many as it takes until ``MAX_EDITS`` edits can't change all of them. Pieces that
    overlap change together, so that takes up to one more than the edits can change. Pieces of a single row are left
    out, as no other row has them. A text with too few pieces also gets all texts that it becomes when up to
    two characters are deleted.
    """
    padded = F.concat(F.lit("\u0002" * (PIECE_CHARS - 1)), F.col("text"), F.lit("\u0003" * (PIECE_CHARS - 1)))
    pieces = F.explode(F.array_distinct(F.transform(F.sequence(F.lit(1), F.length("text") + PIECE_CHARS - 1),
                                                    lambda i: F.substring(padded, i, PIECE_CHARS)))).alias("piece")
    different = materialize(texts.groupBy(F.col(column).alias("text")).agg(F.count(F.lit(1)).alias("rows")), "texts")
    # stored, so that its size is known when the join is planned
    counts = materialize(different.select("rows", pieces).groupBy("piece").agg(F.sum("rows").alias("n")), "piece_counts")
    # texts are dealt before their pieces are made, which then needn't be shuffled to bring them together again
    slices = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rarest = (different.repartition(slices, "text").select("text", pieces).join(counts, "piece").groupBy("text")
              .agg(F.sort_array(F.collect_list(F.struct("n", "piece"))).alias("ranked")))
    places = F.transform(F.slice("ranked.piece", 1, CHANGED + 1), lambda piece: F.position(piece, padded))
    enough = F.filter(F.sequence(F.lit(MAX_EDITS + 1), F.lit(CHANGED)),
                      lambda n: _edits_to_change(F.slice("places", 1, n)) > MAX_EDITS)
    rare = F.slice("ranked", F.lit(1), F.coalesce(F.get(enough, F.lit(0)), F.lit(CHANGED + 1)))
    short = F.size("ranked") <= 2 * CHANGED
    deleted = F.transform(_without_one(_without_one(F.array("text"))), lambda t: F.concat(F.lit("\u0001"), t))
    return rarest.withColumn("places", places).select("text", F.concat(
        F.filter(rare, lambda r: r.n > 1).piece,
        F.when(short, deleted).otherwise(F.array().cast("array<string>"))).alias("keys"))


def customer_identity(records: DataFrame, id_col: str = "record", name_col: str = "customerName",
                      address_col: str = "addressLine1") -> DataFrame:
    """One row per record: the smallest record of its customer and how many records that customer has.

    Records belong together if their names and their addresses each differ by two typing errors at most, directly or over
    other records. Letter case and white space don't count. Records that are equal in both meet as one, so a customer that
    was entered thousands of times costs no more than another. A record without a name or address stands alone.
    """
    texts = materialize(records.select(F.col(id_col).alias("record"), comparable_text(F.col(name_col)).alias("name"),
                                       comparable_text(F.col(address_col)).alias("address")), "customer_texts")
    known = materialize(texts.where("name IS NOT NULL AND address IS NOT NULL").groupBy("name", "address")
                        .agg(F.min("record").alias("node")), "different_customers")
    keyed = known
    for column in ("name", "address"):
        keys = _shared_keys(known, column).select(F.col("text").alias(column), F.col("keys").alias(f"{column}_keys"))
        keyed = keyed.join(keys, column)
    keyed = (keyed.select("node", "name", "address", "address_keys", F.explode("name_keys").alias("name_key"))
             .select("node", "name", "address", "name_key", F.explode("address_keys").alias("address_key"))
             .select("node", "name", "address", F.xxhash64("name_key", "address_key").alias("keys")))
    keyed = materialize(keyed, "customer_keys")
    a, b = keyed.alias("a"), keyed.alias("b")

    def near(column: str) -> Column:
        return F.levenshtein(F.col(f"a.{column}"), F.col(f"b.{column}"), MAX_EDITS) >= 0

    links = (a.join(b, (F.col("a.keys") == F.col("b.keys")) & (F.col("a.node") < F.col("b.node")) & near("name") & near("address"))
             .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct())
    groups = (known.join(connected_components(links).withColumnRenamed("component", "_first"), "node", "left")
              .select(F.col("name").alias("_name"), F.col("address").alias("_address"), F.coalesce("_first", "node").alias("_master")))
    named = materialize(texts.join(groups, (F.col("name") == F.col("_name")) & (F.col("address") == F.col("_address")), "left")
                        .select("record", F.coalesce("_master", "record").alias("master_record")), "customer_masters")
    sizes = named.groupBy("master_record").agg(F.count(F.lit(1)).alias("records"))
    return named.join(sizes, "master_record").select(F.col("record").alias(id_col), "master_record", "records")


# ---------------------------------------------------------------------------
# History over repeated imports


def _days(spark: SparkSession, root: str) -> list[str]:
    """The days whose import is in the history, in order."""
    try:
        days = spark.read.parquet(f"{root}/open").select(F.col("day").cast("string")).distinct().collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted(row.day for row in days)


def update_history(imported: DataFrame, root: str, day: dt.date, key: str) -> None:
    """Take the full state of a table on ``day`` into its history under ``root``.

    Rows that stay the same stay open. A row that changed or is gone is closed with ``valid_to`` = ``day``, and
    new values are open from ``day`` on. Only the open rows of the import before are read, not the whole history. Each
    day has its own folders, so importing a day again replaces its own result and nothing else. An import older
    than the last one must be followed by those after it again, unless it is unchanged. An import without rows is recorded too.
    """
    spark, columns = imported.sparkSession, imported.columns
    values = F.struct(*[F.col(f"`{c}`") for c in columns])
    new = imported.select(F.col(f"`{key}`").alias("_key"), values.alias("_new"))
    before = [d for d in _days(spark, root) if d < day.isoformat()]
    if before:
        old = spark.read.parquet(f"{root}/open/day={before[-1]}").where("valid_from IS NOT NULL").select(
            F.col("row").alias("_old"), "valid_from")
    else:
        old = spark.createDataFrame([], f"_old {new.schema['_new'].dataType.simpleString()}, valid_from date")
    both = materialize(old.join(new, F.col(f"_old.`{key}`") == F.col("_key"), "full"), "history_changes")
    same, today = F.col("_old").eqNullSafe(F.col("_new")), F.lit(day).cast("date")
    closed = both.where(F.col("_old").isNotNull() & ~same).select(F.col("_old").alias("row"), "valid_from", today.alias("valid_to"))
    still = both.where(F.col("_new").isNotNull()).select(
        F.col("_new").alias("row"), F.when(same, F.col("valid_from")).otherwise(today).alias("valid_from"))
    marker = spark.range(1).select(F.lit(None).cast(still.schema["row"].dataType).alias("row"), F.lit(None).cast("date").alias("valid_from"))
    closed.write.mode("overwrite").parquet(f"{root}/closed/day={day}")
    still.unionByName(marker).write.mode("overwrite").parquet(f"{root}/open/day={day}")


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """Every state that a row had, with ``valid_from`` and ``valid_to`` (NULL while it still holds)."""
    last = _days(spark, root)[-1]
    still = spark.read.parquet(f"{root}/open/day={last}").where("valid_from IS NOT NULL")
    closed = spark.read.schema(still.schema.add("valid_to", "date").add("day", "date")).parquet(f"{root}/closed")
    return (closed.where(F.col("day") <= F.lit(last).cast("date")).drop("day")
            .unionByName(still, allowMissingColumns=True).select("row.*", "valid_from", "valid_to"))
