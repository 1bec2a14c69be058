"""Incremental versions of the jobs on Structured Streaming.

Every stream reads newly landed files from a folder, keeps its progress and
aggregation state in a checkpoint, and writes each micro-batch through
``foreachBatch`` into a folder keyed by the batch id. A batch that is
replayed after a failure overwrites its own folder, so a restart neither
loses nor double counts input (the file source and the state store are
replayed from the checkpoint; the sink is idempotent per batch).

Keyed outputs are upserted: each batch writes the new values of the keys it
changed, and readers take, per key, the row of the latest batch. Running with
``availableNow`` processes everything that has landed and stops, which suits
scheduled runs; without it the same query runs continuously.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fintally.plans import chargepoints, sales, statements, trades
from fintally.sources.tables import materialize

EXACT = "decimal(38,12)"


def write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch to ``path/batch_id=N`` (replaying a batch replaces it)."""
    batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def _only_if_missing(error: AnalysisException) -> None:
    """Let an error pass that says nothing was written yet; raise any other again."""
    if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
        raise error


def read_batches(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """All rows written by :func:`write_batch` (empty when nothing was written)."""
    try:
        return spark.read.parquet(path).drop("batch_id")
    except AnalysisException as error:
        _only_if_missing(error)
        return spark.createDataFrame([], schema)


def _latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    return (rows.groupBy(*keys)
            .agg(F.max_by(F.struct(*values, "batch_id"), "batch_id").alias("v"))
            .select(*keys, *[F.col(f"v.{c}").alias(c) for c in values], F.col("v.batch_id").alias("batch_id")))


def _compaction(spark: SparkSession, path: str) -> tuple[DataFrame | None, int]:
    """The newest compacted snapshot of an upsert log and the last batch it covers."""
    try:
        marks = spark.read.parquet(f"{path.rstrip('/')}/_compacted")
    except AnalysisException as error:
        _only_if_missing(error)
        return None, -1
    upto = marks.select(F.max("upto")).first()[0]
    return marks.where(F.col("upto") == upto).drop("upto"), upto


def read_upserted(spark: SparkSession, path: str, keys: list[str], schema: StructType | str) -> DataFrame:
    """Latest row per key: the newest compacted snapshot plus the batches after it.

    Batch folders are partitions (``batch_id=N``), so the batches already
    covered by a compaction are pruned from the read.
    """
    base, upto = _compaction(spark, path)
    try:
        batches = spark.read.parquet(path).where(F.col("batch_id") > upto)
    except AnalysisException as error:
        _only_if_missing(error)
        batches = None
    if batches is None and base is None:
        return spark.createDataFrame([], schema)
    rows = batches if base is None else (base if batches is None else base.unionByName(batches))
    return _latest_per_key(rows, keys).drop("batch_id")


def compact_upserts(spark: SparkSession, path: str, keys: list[str]) -> int:
    """Fold an upsert log into one snapshot so later reads skip the old batches.

    The snapshot is written next to the batches under ``_compacted/upto=N``;
    nothing is deleted, so a reader that started earlier still finds its
    files. Returns the last batch id covered.
    """
    base, upto = _compaction(spark, path)
    all_batches = spark.read.parquet(path)
    newest = all_batches.select(F.max("batch_id")).first()[0]
    if newest is None or newest <= upto:
        return upto
    rows = all_batches.where((F.col("batch_id") > upto) & (F.col("batch_id") <= newest))
    if base is not None:
        rows = base.unionByName(rows)
    (_latest_per_key(rows, keys).write.mode("overwrite")
     .parquet(f"{path.rstrip('/')}/_compacted/upto={newest}"))
    return newest


def _run(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
         mode: str = "update", available_now: bool = True):
    writer = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(sink))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _file_stream(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true").parquet(folder))


# ---------------------------------------------------------------------------
# Statement files: accept or reject whole files as they land


STATEMENT_REPORT_SCHEMA = ("account string, source_file string, lines bigint, bad_date_cells bigint, "
                           "bad_amount_cells bigint, zeroed_cells bigint, sign_dropped_cells bigint, "
                           "accepted boolean")
STATEMENT_SCHEMA = ("account string, source_file string, row_no bigint, date date, description string, "
                    "debit decimal(18,2), credit decimal(18,2), balance decimal(18,2)")


def ingest_statement_files(spark: SparkSession, landing: str, schema: StructType, output: str,
                           checkpoint: str, files_per_batch: int = 50, available_now: bool = True):
    """Clean statement files as they land; append accepted rows and the file report.

    All lines of one statement file arrive in one landed file, so a file is
    always judged whole within one micro-batch.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        judged = materialize(statements.judge_lines(batch), "judged_batch")
        write_batch(statements.accepted_from_judged(judged), batch_id, f"{output}/statements")
        write_batch(statements.file_report_from_judged(judged), batch_id, f"{output}/file_report")

    return _run(_file_stream(spark, landing, schema, files_per_batch), sink, checkpoint,
                mode="append", available_now=available_now)


def read_ingested_statements(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, f"{output}/statements", STATEMENT_SCHEMA)


# ---------------------------------------------------------------------------
# Keyed running aggregates, upserted per key


CHARGEPOINT_STATE_SCHEMA = ("chargepoint_id string, total decimal(38,12), n bigint, longest double")


def stream_chargepoint_stats(spark: SparkSession, landing: str, schema: StructType, output: str,
                             checkpoint: str, files_per_batch: int = 50, available_now: bool = True):
    """Keep per-charge-point duration sum, count and maximum current as sessions land."""
    state = (_file_stream(spark, landing, schema, files_per_batch)
             .groupBy(F.col("CPID").alias("chargepoint_id"))
             .agg(F.sum(F.col("PluginDuration").cast(EXACT)).alias("total"),
                  F.count("PluginDuration").alias("n"),
                  F.max("PluginDuration").alias("longest")))
    return _run(state, lambda b, i: write_batch(b, i, output), checkpoint, available_now=available_now)


def read_chargepoint_stats(spark: SparkSession, output: str) -> DataFrame:
    latest = read_upserted(spark, output, ["chargepoint_id"], CHARGEPOINT_STATE_SCHEMA)
    return latest.select(
        "chargepoint_id",
        F.round(F.col("total") / F.col("n"), 2).cast("double").alias("avg_plugin_duration"),
        F.round(F.col("longest").cast(EXACT), 2).cast("double").alias("max_plugin_duration"))


POSITION_SCHEMA = ("symbol string, quantity_buy decimal(38,6), quantity_sell decimal(38,6), "
                   "trade_value_buy decimal(38,12), trade_value_sell decimal(38,12)")


def stream_trade_positions(spark: SparkSession, landing: str, schema: StructType, output: str,
                           checkpoint: str, files_per_batch: int = 50, available_now: bool = True):
    """Keep per-symbol bought and sold totals current as trade rows land."""
    state = (trades.with_trade_value(_file_stream(spark, landing, schema, files_per_batch))
             .where(F.col("trade_type").isin(*trades.SIDES))
             .groupBy("symbol").agg(*trades.side_sums()))
    return _run(state, lambda b, i: write_batch(b, i, output), checkpoint, available_now=available_now)


def read_trade_positions(spark: SparkSession, output: str) -> DataFrame:
    return read_upserted(spark, output, ["symbol"], POSITION_SCHEMA).select(
        "symbol", "quantity_buy", "quantity_sell", "trade_value_buy", "trade_value_sell")


MONTHLY_SALES_SCHEMA = ("product_code string, order_year int, order_month int, "
                        "sales decimal(18,2)")


def stream_product_monthly_sales(spark: SparkSession, landing: str, schema: StructType,
                                 headers: DataFrame, output: str,
                                 checkpoint: str, files_per_batch: int = 50, available_now: bool = True):
    """Keep monthly product sales current as order lines land, late ones included.

    Lines are joined to the order headers as they stand (a stream-static join);
    the state keeps one running total per product code and month, so a late line
    updates its month however old it is. Names are looked up when the totals are
    read, so a renamed product keeps its total.
    """
    h = headers.select("orderNumber", F.year("orderDate").alias("order_year"),
                       F.month("orderDate").alias("order_month"))
    state = (sales.line_amount(_file_stream(spark, landing, schema, files_per_batch))
             .join(h, "orderNumber")
             .groupBy(F.col("productCode").alias("product_code"), "order_year", "order_month")
             .agg(F.sum("amount").cast("decimal(18,2)").alias("sales")))
    return _run(state, lambda b, i: write_batch(b, i, output), checkpoint, available_now=available_now)


def read_product_monthly_sales(spark: SparkSession, output: str, products: DataFrame) -> DataFrame:
    """Monthly totals so far, with the products' names as they are now."""
    names = products.select(F.col("productCode").alias("product_code"), F.col("productName").alias("product_name"),
                            F.col("productLine").alias("product_line"))
    return (read_upserted(spark, output, ["product_code", "order_year", "order_month"], MONTHLY_SALES_SCHEMA)
            .join(names, "product_code")
            .select("product_code", "product_name", "product_line", "sales", "order_year", "order_month"))


# ---------------------------------------------------------------------------
# Idle charge points


SPAN_KEYS, ALARM_KEYS = ["chargepoint_id", "day"], ["chargepoint_id", "idle_since"]
SPAN_SCHEMA = "chargepoint_id string, day bigint, start bigint, end bigint"
ALARM_SCHEMA = "chargepoint_id string, idle_since timestamp, idle_until timestamp, withdrawn boolean"


def _before(spark: SparkSession, path: str, batch_id: int, keys: list[str], schema: str) -> DataFrame:
    """Latest rows per key as they were before a batch, also if that batch is replayed."""
    try:
        rows = spark.read.parquet(path).where(F.col("batch_id") < batch_id)
    except AnalysisException as error:
        _only_if_missing(error)
        return spark.createDataFrame([], schema)
    return _latest_per_key(rows, keys).drop("batch_id")


def stream_idle_alarms(spark: SparkSession, landing: str, schema: StructType, output: str, checkpoint: str,
                       files_per_batch: int = 50, available_now: bool = True):
    """Raise an alarm for every charge point without a session for a day, while sessions arrive in any order.

    The stream keeps one span per charge point and day. After every batch the alarms that follow from the spans are
    compared with those published, and only differences are written: new alarms while the charge point is still idle, their end when
    a session follows, and a withdrawal where a late row shows that there was one. A batch that is replayed after a
    failure compares with the state before it and replaces its own output, so no alarm is lost or raised twice.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, f"{output}/spans")
        now = chargepoints.idle_alarms(materialize(read_upserted(spark, f"{output}/spans", SPAN_KEYS, SPAN_SCHEMA), "idle_spans"))
        now = now.withColumn("withdrawn", F.lit(False))
        published = _before(spark, f"{output}/alarms", batch_id, ALARM_KEYS, ALARM_SCHEMA).select(
            *ALARM_KEYS, F.struct("idle_until", "withdrawn").alias("old"))
        both = now.select(*ALARM_KEYS, F.struct("idle_until", "withdrawn").alias("new")).join(published, ALARM_KEYS, "full")
        gone = F.struct(F.lit(None).cast("timestamp").alias("idle_until"), F.lit(True).alias("withdrawn"))
        changed = both.withColumn("new", F.coalesce("new", gone)).where(~F.col("new").eqNullSafe(F.col("old")))
        write_batch(changed.select(*ALARM_KEYS, "new.*"), batch_id, f"{output}/alarms")

    sessions = chargepoints.session_seconds(_file_stream(spark, landing, schema, files_per_batch))
    return _run(chargepoints.daily_spans(sessions), sink, checkpoint, available_now=available_now)


def read_idle_alarms(spark: SparkSession, output: str) -> DataFrame:
    """The alarms that hold after everything that has arrived."""
    return read_upserted(spark, f"{output}/alarms", ALARM_KEYS, ALARM_SCHEMA).where("NOT withdrawn").drop("withdrawn")
