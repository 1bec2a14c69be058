"""Mixing sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fintally.operators.ordering import sequence_number
from fintally.sources.tables import materialize


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, max_repeats: float) -> DataFrame:
    """Add ``target`` to a table of sources with ``source_size`` and ``weight``.

    The sources share the total of all sizes by weight. A target stops at
    ``max_repeats`` times its source's size, and what is cut off is shared again
    by weight among the others until none is above its limit. Each round is one
    aggregate over the sources that hands two sums to the driver, so the number
    of sources is not limited.
    """
    limit = F.col("source_size") * F.lit(max_repeats)
    total = float(sources.agg(F.sum("source_size").alias("n")).first().n or 0)
    share, full = 0.0, None
    while True:
        at_limit = limit < F.col("weight") * F.lit(share)
        row = sources.agg(F.count_if(at_limit).alias("full"),
                          F.sum(F.when(at_limit, limit)).alias("used"),
                          F.sum(F.when(~at_limit, F.col("weight"))).alias("weight")).first()
        if row.full == full or not row.weight:
            break
        full, share = row.full, (total - float(row.used or 0)) / float(row.weight)
    return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(share)).cast("double"))


def plan_mix(docs: DataFrame, weights: DataFrame, source_col: str = "source", id_col: str = "doc_id",
             text_col: str = "text", max_repeats: float = 3.0, seed: int = 7) -> DataFrame:
    """How often the mix takes every document: its id, source, ``size`` (words), ``source_size``,
    ``target`` (words its source should give) and ``copies``.

    ``weights`` has one row per source with ``source`` and ``weight``; a source without a
    row has target and copies 0. A document is taken ``floor(rate)`` times, where the rate is
    its source's target over its size, and once more with the probability of the
    rate's fraction. That draw is seeded by a hash of the source. Documents of like size
    share the draws evenly instead of each drawing alone, so even a source of a few
    dozen documents comes as near its target as its largest document allows. Reruns and retried tasks
    take the same copies.

    A document without words has size 0. NULL is a source like any other. Rows that share
    both id and source, also a NULL id, count as one document, so number the rows of a table
    whose ids can repeat. Sizes are summed in each task before the shuffle and documents are
    ranked over range partitions, so one source may hold any part of the rows.
    """
    sizes = materialize(docs.select(F.col(id_col).alias("_id"), F.col(source_col).alias("_source"),
                                    word_count(F.col(text_col)).alias("size"))
                        .groupBy("_id", "_source").agg(F.sum("size").alias("size")), "document_sizes")
    sources = (sizes.groupBy("_source").agg(F.sum("size").alias("source_size"))
               .join(weights.select(F.col("source").alias("_named"), "weight"),
                     F.col("_source").eqNullSafe(F.col("_named")), "left")
               .select(F.col("_source").alias("_of"), "source_size", F.coalesce("weight", F.lit(0)).alias("weight")))
    targets = source_targets(materialize(sources, "source_sizes"), max_repeats).drop("weight")

    order = [F.desc("size"), F.xxhash64("_id", F.lit(seed)).asc(), F.col("_id").asc()]
    ranked = sequence_number(sizes, order, ["_source"], out_col="_rank")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    start = F.pmod(F.xxhash64("_source", F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    taken = [F.floor((F.col("_rank") - back) * F.col("_part") + start) for back in (0, 1)]
    return (ranked.join(targets, F.col("_source").eqNullSafe(F.col("_of")))
            .withColumn("_part", rate - F.floor(rate))
            .select(F.col("_id").alias(id_col), F.col("_source").alias(source_col), "size", "source_size", "target",
                    (F.floor(rate) + taken[0] - taken[1]).cast("int").alias("copies")))


def take_copies(docs: DataFrame, plan: DataFrame, source_col: str = "source", id_col: str = "doc_id") -> DataFrame:
    """Every document as many times as ``plan`` (of :func:`plan_mix`) says, with the columns of ``docs``."""
    copies = plan.where("copies > 0").select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                             F.sequence(F.lit(1), F.col("copies")).alias("copies"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("of_id"), F.col(source_col).alias("of_source"))
    return (rows.join(copies, F.col("of_id").eqNullSafe(F.col("id")) & F.col("of_source").eqNullSafe(F.col("source")))
            .select("row", F.explode("copies")).select("row.*"))
