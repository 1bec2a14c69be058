"""Order-dependent operators that stay distributed under skew.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of one key to
one task. When one account or symbol holds a large share of the data, that
task does most of the work. The operators here cut the ordered data into
balanced pieces first and then stitch the pieces together with small
per-piece summaries:

* :func:`sequence_number` numbers rows 1..n (globally or per group) using
  range partitioning, so each task holds a similar slice of the sort order.
* :func:`forward_fill` carries the last non-NULL value forward; values are
  first reduced to one per (group, bucket), the carry between buckets is
  computed on that small table, and only rows inside one bucket share a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType
from pyspark.sql.window import Window

from fintally.sources.tables import materialize

# monotonically_increasing_id puts the partition index in the upper 31 bits
# and the record position within the partition in the lower 33 bits.
_ROW_BITS = 33


def _range_slices(df: DataFrame, keys: list[Column], pieces: int | None) -> DataFrame:
    """Range-partition on ``keys``; with no fixed count, adaptive execution sizes
    the slices (it only merges neighbouring ranges, so slice order is kept)."""
    return df.repartitionByRange(pieces, *keys) if pieces else df.repartitionByRange(*keys)


def sequence_number(df: DataFrame, order: list[Column], group_cols: list[str] | None = None,
                    out_col: str = "rn", pieces: int | None = None,
                    stage_input: bool = False) -> DataFrame:
    """Number rows 1, 2, ... in ``order`` (within each group if given).

    Rows are range-partitioned on (group, order) into ``pieces`` slices and
    sorted inside each slice, so no single task receives a whole hot group.
    Each slice counts its rows per group; a running sum over those counts
    (at most pieces x groups rows) gives every slice its starting offset.
    ``order`` must be a total order for the numbering to be reproducible;
    fully identical rows may tie and then take consecutive numbers. The
    sliced rows are stored once in the shared work folder, which also cuts
    the lineage a lost executor would otherwise have to replay. Range
    partitioning samples its input before shuffling it, so an input that is
    costly to compute can be stored first with ``stage_input``.
    """
    group_cols = group_cols or []
    keys = [F.col(g).asc_nulls_first() for g in group_cols] + list(order)
    source = materialize(df, "sequence_input") if stage_input else df
    ranged = (_range_slices(source, keys, pieces)
              .sortWithinPartitions(*keys)
              .withColumn("_piece", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), _ROW_BITS))
              )
    # range bounds come from a sample; storing the numbered slices once keeps
    # the counts and the rows they describe from the same pass
    ranged = materialize(ranged, "sequence_number")
    per_piece = (ranged.groupBy(*group_cols, "_piece")
                 .agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")))
    w = Window.partitionBy(*group_cols).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_piece.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    join_keys = group_cols + ["_piece"]
    small = offsets.select(*[F.col(k).alias(f"_o_{k}") for k in join_keys], "_offset", "_first")
    cond = [F.col(k).eqNullSafe(F.col(f"_o_{k}")) for k in join_keys]
    return (ranged.join(small, cond)
            .select(*df.columns,
                    (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).alias(out_col)))


def forward_fill(df: DataFrame, value_col: str, group_cols: list[str], bucket_col: str,
                 order_cols: list[str], out_col: str | None = None) -> DataFrame:
    """Replace NULLs of ``value_col`` by the last earlier non-NULL value of the group.

    "Earlier" is the order (bucket, *order_cols). The last non-NULL value of
    each (group, bucket) is found by an aggregation; a window over that small
    table carries it across buckets; a window inside each bucket finishes the
    job. Filling twice gives the same result as filling once, and non-NULL
    values never change.
    """
    out_col = out_col or value_col
    keys = group_cols + [bucket_col]
    value = F.col(value_col)
    last_in_bucket = (df.groupBy(*keys)
                      .agg(F.max_by(value, F.when(value.isNotNull(),
                                                  F.struct(*order_cols))).alias("_last")))
    across = Window.partitionBy(*group_cols).orderBy(bucket_col).rowsBetween(
        Window.unboundedPreceding, -1)
    carry = last_in_bucket.select(*[F.col(k).alias(f"_c_{k}") for k in keys],
                                  F.last("_last", ignorenulls=True).over(across).alias("_carry"))
    inside = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    within = df.withColumn("_within", F.last(value, ignorenulls=True).over(inside))
    filled = within.join(carry, [F.col(k).eqNullSafe(F.col(f"_c_{k}")) for k in keys], "left")
    columns = df.columns if out_col in df.columns else [*df.columns, out_col]
    return (filled.withColumn(out_col, F.coalesce("_within", "_carry"))
            .select(*columns))


def running_aggregates(df: DataFrame, group_cols: list[str], order: list[Column],
                       specs: dict[str, tuple[str, Column | str, bool]],
                       pieces: int | None = None, stage_input: bool = False) -> DataFrame:
    """Running sum, min or last non-NULL value per group in ``order``, skew-safe.

    ``specs`` maps an output column to (kind, value, exclusive) with kind one
    of 'sum', 'min' or 'last'; an exclusive aggregate leaves the current row
    out. Kind 'min_of_sum' takes (value, mask) and gives, for each row, the
    smallest running sum of ``value`` seen at a row where ``mask`` holds.

    Rows are range-partitioned on (group, order) into balanced slices. Each slice computes its own running values,
    which are stored. A group that goes on in the next slice takes the totals of its earlier slices along. At
    most one group does so at the end of each slice, so that table never has more rows than there are slices.
    A hot group is thus spread over many tasks. ``stage_input`` stores a costly input once before it is sampled
    and shuffled.
    """
    group_cols = group_cols or []
    keys = [F.col(g).asc_nulls_first() for g in group_cols] + list(order)
    source = materialize(df, "running_input") if stage_input else df
    within = (_range_slices(source, keys, pieces)
              .sortWithinPartitions(*keys)
              .withColumn("_piece", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    upto = Window.partitionBy(*group_cols, "_piece").orderBy("_pos")
    incl = upto.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    excl = upto.rowsBetween(Window.unboundedPreceding, -1)

    def agg(kind: str, c: Column, w: Window) -> Column:
        if kind == "sum":
            return F.sum(c).over(w)
        if kind == "min":
            return F.min(c).over(w)
        return F.last(c, ignorenulls=True).over(w)

    def column(c: Column | str) -> Column:
        return F.col(c) if isinstance(c, str) else c

    running = ["_piece", "_is_last"]
    for name, (kind, v, exclusive) in specs.items():
        if kind == "min_of_sum":
            # running sum inside the slice, then its running minimum over masked rows
            v, mask = map(column, v)
            within = within.withColumn(f"_s_{name}", F.sum(v).over(incl))
            kind, v = "min", F.when(mask, F.col(f"_s_{name}"))
            running.append(f"_s_{name}")
        within = within.withColumn(f"_in_{name}", agg(kind, column(v), incl))
        running.append(f"_in_{name}")
        if exclusive:
            within = within.withColumn(f"_ex_{name}", agg(kind, column(v), excl))
            running.append(f"_ex_{name}")
    # range bounds come from a sample; storing the running values once keeps them and the totals from the same pass
    within = materialize(within.withColumn("_is_last", F.lead("_pos").over(upto).isNull())
                         .select(*df.columns, *running), "running_aggregates")
    slices = Window.partitionBy(*group_cols).orderBy("_piece")
    before = slices.rowsBetween(Window.unboundedPreceding, -1)
    totals = within.where("_is_last").withColumn("_goes_on", F.lag("_piece").over(slices).isNotNull())
    carried = []
    for name, (kind, _, _) in specs.items():
        if kind == "min_of_sum":
            # sum of earlier slices, then the least (earlier sum + slice minimum)
            totals = totals.withColumn(f"_cs_{name}", F.sum(f"_s_{name}").over(before))
            carried += [F.col(f"_cs_{name}"),
                        F.min(F.coalesce(F.col(f"_cs_{name}"), F.lit(0)) + F.col(f"_in_{name}"))
                        .over(before).alias(f"_c_{name}")]
        else:
            carried.append(agg(kind, F.col(f"_in_{name}"), before).alias(f"_c_{name}"))
    carry = totals.select(
        *[F.col(g).alias(f"_k_{g}") for g in group_cols], F.col("_piece").alias("_k_piece"), "_goes_on", *carried)
    # stored, so that its size is known when the join is planned
    carry = materialize(carry.where("_goes_on").drop("_goes_on"), "running_totals")
    cond = [F.col(g).eqNullSafe(F.col(f"_k_{g}")) for g in group_cols] + [
        F.col("_piece") == F.col("_k_piece")]
    joined = within.join(carry, cond, "left")
    out = []
    for name, (kind, v, exclusive) in specs.items():
        own, prior = F.col(f"_ex_{name}" if exclusive else f"_in_{name}"), F.col(f"_c_{name}")
        if kind == "sum":
            dtype = df.select(column(v).alias(name)).schema[name].dataType
            if isinstance(dtype, DecimalType):
                # keep the scale: two sums of this width add up without rounding
                wide = f"decimal({min(dtype.precision + 10, 33)},{dtype.scale})"
                own, prior = own.cast(wide), prior.cast(wide)
            value = F.when(own.isNull() & prior.isNull(), F.lit(None)).otherwise(
                F.coalesce(prior, F.lit(0)) + F.coalesce(own, F.lit(0)))
        elif kind == "min":
            value = F.least(prior, own)
        elif kind == "min_of_sum":
            shift = F.coalesce(F.col(f"_cs_{name}"), F.lit(0))
            value = F.least(prior, shift + own)
        else:
            value = F.coalesce(own, prior)
        out.append(value.alias(name))
    return joined.select(*df.columns, *out)
