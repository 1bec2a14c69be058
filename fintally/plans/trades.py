"""Broker trade books: stacked exports, positions, sequences and FIFO matching.

Input is ``trades``: one row per executed trade line of broker trade-book
exports, with the export's ``source_file``. Overlapping exports repeat
trades, so every job states whether it counts repeated rows or one row per
``trade_id``.

Plan shape. Per-symbol totals are plain aggregations (partial aggregation
absorbs a hot symbol). Order-dependent results (buy numbering, running
positions, FIFO matching) avoid a single window over one symbol: they use
the range partitioned :func:`~fintally.operators.ordering.sequence_number`
and :func:`~fintally.operators.ordering.running_aggregates`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fintally.functions import decimal_numeral, fiscal_year_label, iso_date
from fintally.operators.ordering import running_aggregates, sequence_number
from fintally.sinks.files import write_parquet, write_snapshot
from fintally.sources.csv_files import read_csv_by_header
from fintally.sources.tables import job_folder, materialize, read_table

QTY = "decimal(38,6)"
VALUE = "decimal(38,12)"
TRADE_COLUMNS = ["trade_id", "order_id", "symbol", "isin", "trade_date", "exchange", "segment",
                 "series", "trade_type", "auction", "quantity", "price", "order_execution_time",
                 "source_file"]
SIDES = ("buy", "sell")


def with_trade_value(trades: DataFrame) -> DataFrame:
    """The stacked trade table with ``trade_value`` = quantity x price (exact)."""
    return trades.select(
        "trade_id", "source_file", "symbol", "isin", "trade_date", "exchange", "segment",
        "trade_type", "quantity", "price",
        (F.col("quantity") * F.col("price")).cast(VALUE).alias("trade_value"))


def distinct_trades(trades: DataFrame, columns: list[str] = TRADE_COLUMNS) -> DataFrame:
    """One row per trade_id with ``columns``: the copy from the smallest source_file.

    An aggregation keyed by trade_id (combined map-side) rather than a window,
    so a trade repeated by many exports costs nothing extra.
    """
    others = [c for c in columns if c != "trade_id"]
    return (trades.groupBy("trade_id")
            .agg(F.min_by(F.struct(*others), "source_file").alias("t"))
            .select("trade_id", *[F.col(f"t.{c}").alias(c) for c in others]))


def daily_trade_totals(stacked: DataFrame) -> DataFrame:
    """Traded value and quantity per day, symbol and side (exact text)."""
    keys = ["trade_date", "symbol", "trade_type"]
    return (stacked.where(F.col("trade_date").isNotNull() & F.col("symbol").isNotNull()
                          & F.col("trade_type").isNotNull())
            .groupBy(*keys)
            .agg(F.coalesce(F.sum("trade_value"), F.lit(0)).cast(VALUE).alias("trade_value"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast(QTY).alias("quantity")))


def side_sums() -> list[Column]:
    out = []
    for measure, dtype in (("quantity", QTY), ("trade_value", VALUE)):
        for side in SIDES:
            out.append(F.coalesce(F.sum(F.when(F.col("trade_type") == side, F.col(measure))), F.lit(0))
                       .cast(dtype).alias(f"{measure}_{side}"))
    return out


def position_pivot(stacked: DataFrame) -> DataFrame:
    """Bought and sold quantity and value per symbol, side by side.

    The pivot is written as conditional sums over the two known sides, one
    aggregation pass with no pivot-value discovery job.
    """
    return (stacked.where(F.col("trade_type").isin(*SIDES))
            .groupBy("symbol").agg(*side_sums())
            .select("symbol", "quantity_buy", "quantity_sell", "trade_value_buy", "trade_value_sell"))


def oversold_symbols(pivot: DataFrame) -> DataFrame:
    """Symbols with strictly more sold than bought."""
    return pivot.where(F.col("quantity_sell") > F.col("quantity_buy"))


def fiscal_year_trade_summary(stacked: DataFrame) -> DataFrame:
    """Bought and sold quantity and value per symbol and April-to-March year."""
    return (stacked.where(F.col("trade_type").isin(*SIDES))
            .groupBy("symbol", fiscal_year_label("trade_date").alias("financial_year"))
            .agg(*side_sums(), F.count(F.lit(1)).alias("trades"))
            .select("symbol", "financial_year", "quantity_buy", "quantity_sell",
                    "trade_value_buy", "trade_value_sell", "trades"))


def buy_sequence(trades: DataFrame) -> DataFrame:
    """Number each symbol's buys by trade date, trade_id, source_file."""
    buys = trades.where(F.col("trade_type") == "buy").select(
        "symbol", "trade_date", F.col("quantity").alias("buy_quantity"),
        F.col("price").alias("buy_price"), "trade_id", "source_file")
    order = [F.col("trade_date").asc_nulls_first(), F.col("trade_id").asc_nulls_first(),
             F.col("source_file").asc_nulls_first()]
    return sequence_number(buys, order, ["symbol"], "buy_execution_order")


def running_positions(trades: DataFrame) -> DataFrame:
    """Running holding quantity and value per symbol after each trade.

    Buys add and sells subtract. The running sums come from
    :func:`running_aggregates`, which splits a busy symbol over many tasks.
    """
    is_buy = F.col("trade_type") == "buy"
    value = (F.col("quantity") * F.col("price")).cast("decimal(28,12)")
    t = (trades.where(F.col("trade_type").isin(*SIDES))
         .select("symbol", "trade_id", "source_file", "trade_date", "trade_type", "quantity",
                 "price", "order_execution_time"))
    order = [F.col("trade_date").asc_nulls_first(), F.col("order_execution_time").asc_nulls_last(),
             F.col("trade_id").asc_nulls_first(), F.col("source_file").asc_nulls_first()]
    run = running_aggregates(t, ["symbol"], order, {
        "_q": ("sum", F.when(is_buy, F.col("quantity")).otherwise(-F.col("quantity")), False),
        "_v": ("sum", F.when(is_buy, value).otherwise(-value), False)})
    return run.select(
        "symbol", "trade_id", "source_file", "trade_date", "trade_type", "quantity",
        F.coalesce("_q", F.lit(0)).cast(QTY).alias("running_quantity"),
        F.coalesce("_v", F.lit(0)).cast(VALUE).alias("running_value"))


def first_trade_day(trades: DataFrame) -> DataFrame:
    """All trades of the earliest trade date."""
    return trades.where(F.col("trade_date") == trades.select(F.min("trade_date")).scalar())


def first_trades(trades: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` trades in execution order (a bounded top-n preview)."""
    return trades.orderBy(F.col("order_execution_time").asc_nulls_last(),
                          F.col("trade_id").asc_nulls_last(),
                          F.col("source_file").asc_nulls_last()).limit(n)


def fifo_lot_matching(trades: DataFrame) -> DataFrame:
    """Match each sell to the earliest open buys of its symbol, first in first out.

    Quantities are laid on a number line per symbol. Buys occupy consecutive
    intervals in processing order. With B the buys before a sell and S the
    sells up to it, the buy quantity consumed after sell k is
    C_k = S_k + min(0, min over sells j <= k of (B_j - S_j)): a sell can only
    consume what was bought before it, and any shortfall stays unmatched.
    Sell k consumes [C_(k-1), C_k). Each overlap of a consumed interval with a
    buy interval is one match, found where the later of the two intervals
    starts: sorting all start points by position and carrying the latest buy
    and sell forward pairs every overlap exactly once.

    The running values come from two :func:`running_aggregates` passes (range
    partitioned, so a symbol with a large share of trades spreads over many
    tasks): one for B, S and the running minimum, one for the sweep. The work
    grows with the number of trades, never with buys x sells.
    """
    needed = ["symbol", "trade_id", "trade_type", "quantity", "price", "trade_date", "order_execution_time"]
    t = (distinct_trades(trades, needed)
         .where(F.col("trade_type").isin(*SIDES) & (F.col("quantity") > 0)
                & F.col("price").isNotNull())
         .select(*needed))
    order = [F.col("trade_date").asc_nulls_first(), F.col("order_execution_time").asc_nulls_last(),
             F.col("trade_id").asc()]
    is_buy = F.col("trade_type") == "buy"
    q = F.col("quantity")
    zero = F.lit(0).cast("decimal(18,6)")
    qty = "decimal(30,6)"
    # B - S is itself a running sum (buys add, sells subtract), so its minimum
    # over sells comes out of the same pass as B and S
    net = F.when(is_buy, q).otherwise(-q)
    sums = running_aggregates(t, ["symbol"], order, {
        "_b": ("sum", F.when(is_buy, q).otherwise(zero), False),
        "_s": ("sum", F.when(~is_buy, q).otherwise(zero), False),
        "_low": ("min_of_sum", (net, ~is_buy), False),
        "_low_before": ("min_of_sum", (net, ~is_buy), True)})
    sums = sums.withColumn("_b", F.col("_b").cast(qty)).withColumn("_s", F.col("_s").cast(qty))
    sells = (sums.where(~is_buy)
             .withColumn("_c", (F.col("_s") + F.least(F.lit(0), F.col("_low"))).cast(qty))
             .withColumn("_c_prev", (F.col("_s") - q + F.least(F.lit(0), F.coalesce(
                 F.col("_low_before"), F.lit(0)))).cast(qty)))

    buy_info = F.struct(F.col("trade_id").alias("id"), (F.col("_b") - q).cast(qty).alias("start"),
                        F.col("_b").alias("end"), F.col("price").alias("price"))
    sell_info = F.struct(F.col("trade_id").alias("id"), F.col("_c_prev").alias("start"),
                         F.col("_c").alias("end"), F.col("price").alias("price"))
    null_info = F.lit(None).cast(
        "struct<id:bigint,start:decimal(30,6),end:decimal(30,6),price:decimal(18,6)>")
    starts = (sums.where(is_buy).select("symbol", (F.col("_b") - q).cast(qty).alias("pos"),
                                        F.lit(0).alias("kind"), buy_info.alias("buy"),
                                        null_info.alias("sell"))
              .unionByName(sells.where(F.col("_c") > F.col("_c_prev")).select(
                  "symbol", F.col("_c_prev").alias("pos"), F.lit(1).alias("kind"),
                  null_info.alias("buy"), sell_info.alias("sell"))))
    current = running_aggregates(starts, ["symbol"], [F.col("pos").asc(), F.col("kind").asc()], {
        "cur_buy": ("last", "buy", False), "cur_sell": ("last", "sell", False)})
    overlap = (F.least("cur_buy.end", "cur_sell.end") - F.greatest("cur_buy.start", "cur_sell.start"))
    # every row brings a new buy or sell, so no pair comes twice
    matched = (current.where(F.col("cur_buy").isNotNull() & F.col("cur_sell").isNotNull())
               .select("symbol", F.col("cur_sell.id").alias("sell_id"), F.col("cur_buy.id").alias("buy_id"),
                       F.col("cur_buy.price").alias("buy_price"), F.col("cur_sell.price").alias("sell_price"),
                       overlap.alias("matched_quantity"))
               .where(F.col("matched_quantity") > 0))
    short = sells.where(q > F.col("_c") - F.col("_c_prev")).select(
        "symbol", F.col("trade_id").alias("sell_id"), F.lit(None).cast("bigint").alias("buy_id"),
        F.lit(None).cast("decimal(18,6)").alias("buy_price"), F.col("price").alias("sell_price"),
        (q - (F.col("_c") - F.col("_c_prev"))).alias("matched_quantity"))
    return (matched.unionByName(short)
            .select("symbol", F.col("sell_id").alias("sell_trade_id"),
                    F.col("buy_id").alias("buy_trade_id"),
                    F.col("matched_quantity").cast("decimal(18,6)").alias("matched_quantity"),
                    "buy_price", "sell_price",
                    (F.col("matched_quantity").cast("decimal(18,6)")
                     * (F.col("sell_price") - F.col("buy_price"))).cast(VALUE).alias("realized_gain")))


def trade_price_quantiles(trades: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile price per symbol.

    ``percentile_approx`` keeps a mergeable sketch per symbol, so a hot
    symbol is summarised in parallel; rank error is at most n / accuracy.
    """
    q = F.percentile_approx("price", [0.5, 0.95], accuracy)
    return (trades.where(F.col("price").isNotNull())
            .groupBy("symbol")
            .agg(F.count("price").alias("n"), q.alias("_q"))
            .select("symbol", "n", F.col("_q")[0].cast("decimal(18,6)").alias("median_price"),
                    F.col("_q")[1].cast("decimal(18,6)").alias("p95_price")))


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables


def _trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trades")


def consolidate_trades_job(spark: SparkSession, data_dir: str,
                           run_date: dt.date | None = None) -> DataFrame:
    """Publish the stacked trade table with trade values as the snapshot of ``run_date``."""
    stacked = with_trade_value(_trades(spark, data_dir))
    return write_snapshot(stacked, job_folder(spark, "consolidate_trades"),
                          run_date or dt.date.today()).select(*stacked.columns)


EXPORT_COLUMNS = ["symbol", "isin", "trade_date", "exchange", "segment", "trade_type", "quantity", "price"]


def consolidate_trade_exports(spark: SparkSession, root: str, output_root: str, run_date: dt.date,
                              relative_to: str | None = None) -> DataFrame:
    """Stack the trade-book exports (``trade*.csv``) of one folder into a typed table with trade values.

    Columns are found by each file's own header. A file that lacks one gives no rows and is
    listed in ``rejected_files`` with what it lacks. The stacked rows are published
    as the snapshot of ``run_date``; returns the stored rows. Trades that overlapping
    exports repeat stay. Subfolders are not read.
    """
    raw = read_csv_by_header(spark, root, EXPORT_COLUMNS, glob="trade*.csv", relative_to=relative_to)
    raw = materialize(raw.where(F.col("account") == root.rstrip("/").rpartition("/")[2]), "trade_exports")
    lacking = F.size("missing_columns") > 0
    write_parquet(raw.where(lacking).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.first("missing_columns").alias("missing_columns")),
        f"{output_root}/rejected_files", mode="overwrite")
    cell = {c: F.nullif(F.col(c), F.lit("")) for c in EXPORT_COLUMNS}
    typed = {"trade_date": iso_date(cell["trade_date"]), "quantity": decimal_numeral(cell["quantity"], 18, 6),
             "price": decimal_numeral(cell["price"], 18, 6)}
    stacked = (raw.where(~lacking)
               .select("source_file", F.col("row_no").cast("bigint").alias("row_no"),
                       *[typed.get(c, cell[c]).alias(c) for c in EXPORT_COLUMNS])
               .withColumn("trade_value", (F.col("quantity") * F.col("price")).cast(VALUE)))
    return write_snapshot(stacked, f"{output_root}/snapshots", run_date)


def distinct_trades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_trades(_trades(spark, data_dir))


def daily_trade_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_trade_totals(with_trade_value(_trades(spark, data_dir)))


def position_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return position_pivot(with_trade_value(_trades(spark, data_dir)))


def oversold_symbols_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return oversold_symbols(position_pivot(with_trade_value(_trades(spark, data_dir))))


def fiscal_year_trade_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fiscal_year_trade_summary(with_trade_value(_trades(spark, data_dir)))


def buy_sequence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the numbered buys as the temporary view ``buy_sequence`` and query it."""
    buy_sequence(_trades(spark, data_dir)).createOrReplaceTempView("buy_sequence")
    return spark.sql("SELECT symbol, trade_date, buy_quantity, buy_price, trade_id, source_file, "
                     "buy_execution_order FROM buy_sequence")


def running_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_positions(_trades(spark, data_dir))


def first_trade_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_trade_day(_trades(spark, data_dir))


def first_trades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_trades(_trades(spark, data_dir))


def fifo_lot_matching_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fifo_lot_matching(_trades(spark, data_dir))


def trade_price_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_price_quantiles(_trades(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)

CONSOLIDATE_TRADES_SQL = """
SELECT trade_id, source_file, symbol, isin, trade_date, exchange, segment, trade_type, quantity, price,
       CAST(CAST(quantity AS DECIMAL(38,6)) * price AS DECIMAL(38,12)) AS trade_value FROM trades"""

DISTINCT_TRADES_SQL = """
SELECT trade_id, order_id, symbol, isin, trade_date, exchange, segment, series, trade_type, auction,
       quantity, price, order_execution_time, source_file
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY trade_id ORDER BY source_file) AS k FROM trades) WHERE k = 1"""

DAILY_TRADE_TOTALS_SQL = """
SELECT trade_date, symbol, trade_type,
       CAST(COALESCE(SUM(CAST(quantity AS DECIMAL(38,6)) * price), 0) AS DECIMAL(38,12)) AS trade_value,
       CAST(COALESCE(SUM(quantity), 0) AS DECIMAL(38,6)) AS quantity
FROM trades WHERE trade_date IS NOT NULL AND symbol IS NOT NULL AND trade_type IS NOT NULL
GROUP BY 1, 2, 3"""

_SIDE_SUMS_SQL = """
       CAST(COALESCE(SUM(quantity) FILTER (WHERE trade_type = 'buy'), 0) AS DECIMAL(38,6)) AS quantity_buy,
       CAST(COALESCE(SUM(quantity) FILTER (WHERE trade_type = 'sell'), 0) AS DECIMAL(38,6)) AS quantity_sell,
       CAST(COALESCE(SUM(CAST(quantity AS DECIMAL(38,6)) * price) FILTER (WHERE trade_type = 'buy'), 0) AS DECIMAL(38,12))
         AS trade_value_buy,
       CAST(COALESCE(SUM(CAST(quantity AS DECIMAL(38,6)) * price) FILTER (WHERE trade_type = 'sell'), 0) AS DECIMAL(38,12))
         AS trade_value_sell"""

POSITION_PIVOT_SQL = f"""
SELECT symbol, {_SIDE_SUMS_SQL}
FROM trades WHERE trade_type IN ('buy', 'sell') GROUP BY symbol"""

OVERSOLD_SYMBOLS_SQL = f"SELECT * FROM ({POSITION_PIVOT_SQL}) WHERE quantity_sell > quantity_buy"

FISCAL_YEAR_TRADE_SUMMARY_SQL = f"""
SELECT symbol,
       'FY ' || year(trade_date - INTERVAL 3 MONTH) || ' - ' || (year(trade_date - INTERVAL 3 MONTH) + 1)
         AS financial_year,
       {_SIDE_SUMS_SQL}, COUNT(*) AS trades
FROM trades WHERE trade_type IN ('buy', 'sell') GROUP BY 1, 2"""

BUY_SEQUENCE_SQL = """
SELECT symbol, trade_date, quantity AS buy_quantity, price AS buy_price, trade_id, source_file,
       ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY trade_date, trade_id, source_file) AS buy_execution_order
FROM trades WHERE trade_type = 'buy'"""

RUNNING_POSITIONS_SQL = """
SELECT symbol, trade_id, source_file, trade_date, trade_type, quantity,
       CAST(COALESCE(SUM(CASE WHEN trade_type = 'buy' THEN quantity ELSE -quantity END) OVER w, 0)
         AS DECIMAL(38,6)) AS running_quantity,
       CAST(COALESCE(SUM(CASE WHEN trade_type = 'buy' THEN CAST(quantity AS DECIMAL(38,6)) * price ELSE -(CAST(quantity AS DECIMAL(38,6)) * price) END)
         OVER w, 0) AS DECIMAL(38,12)) AS running_value
FROM trades WHERE trade_type IN ('buy', 'sell')
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date, order_execution_time NULLS LAST, trade_id, source_file
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

FIRST_TRADE_DAY_SQL = "SELECT * FROM trades WHERE trade_date = (SELECT MIN(trade_date) FROM trades)"

FIRST_TRADES_SQL = """
SELECT * FROM trades ORDER BY order_execution_time NULLS LAST, trade_id, source_file LIMIT 100"""
