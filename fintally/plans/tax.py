"""Tax profit-and-loss workbooks: lots, long-term gains and section summaries.

Input is ``workbook_rows``, workbooks decoded to a grid. A tax report
(``source_file`` under ``tax/``) has 14 columns; columns 0 and 13 are
padding and column 1 holds titles and markers. Sheet 0 lists equity lots
above the ``Equity - Buyback`` marker; the ``Equity`` sheet stacks the
``Intraday``, ``Short Term Trades`` and ``Long Term Trades`` blocks. Many
workbooks are handled by one job; every rule is per sheet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fintally.functions import decimal_numeral, holding_term, integer_numeral
from fintally.operators.grids import (by_name, cut_at_marker, has_marker, label_sections,
                                      promote_header, slice_rows, split_at_first_markers)
from fintally.sinks.files import write_parquet
from fintally.sources.tables import job_folder, materialize, read_table
from fintally.sources.workbooks import decode_workbooks

TAX_PREFIX = "tax/"
STOP_MARKER = "Equity - Buyback"
SECTION_MARKERS = ["Intraday", "Short Term Trades", "Long Term Trades"]
MONEY = "decimal(18,2)"
# cells 1..12 carry data; 0 and 13 are padding
FIRST_CELL, LAST_CELL = 1, 12


def _tax_sheets(grid: DataFrame) -> DataFrame:
    return grid.where(F.col("source_file").startswith(TAX_PREFIX))


def exits_sheet_rows(grid: DataFrame) -> DataFrame:
    """Rows of each tax report's first sheet above its stop marker."""
    return cut_at_marker(_tax_sheets(grid).where(F.col("sheet_no") == 0), STOP_MARKER)


def rejected_tax_reports(grid: DataFrame) -> DataFrame:
    """Tax reports whose first sheet lacks the stop marker (they give no lots)."""
    return (has_marker(_tax_sheets(grid).where(F.col("sheet_no") == 0), STOP_MARKER)
            .where(~F.col("has_marker")).select("source_file"))


def tax_lots(grid: DataFrame) -> DataFrame:
    """Equity lots of every tax report, each classified intra, short or long."""
    table = promote_header(exits_sheet_rows(grid), ["source_file", "sheet_no"], FIRST_CELL, LAST_CELL)
    turnover = decimal_numeral(by_name("Turnover"))
    days = integer_numeral(by_name("Period of Holding"))
    return table.select(
        "source_file", "row_no", by_name("Symbol").alias("symbol"),
        decimal_numeral(by_name("Quantity")).alias("quantity"),
        decimal_numeral(by_name("Buy Value")).alias("buy_value"),
        decimal_numeral(by_name("Sell Value")).alias("sell_value"),
        decimal_numeral(by_name("Profit")).alias("profit"),
        days.alias("holding_days"), turnover.alias("turnover"),
        holding_term(turnover, days).alias("term"))


def long_term_gains(lots: DataFrame) -> DataFrame:
    """Sums of long-term lots per report and symbol (a sum of only NULLs is 0)."""
    measures = ["quantity", "buy_value", "sell_value", "profit"]
    return (lots.where(F.col("term") == "long")
            .groupBy("source_file", "symbol")
            .agg(*[F.coalesce(F.sum(m), F.lit(0)).cast(MONEY).alias(m) for m in measures]))


def gains_by_term(lots: DataFrame) -> DataFrame:
    """Number of lots and their sums per report, holding term and symbol (a sum of only NULLs is 0)."""
    measures = ["quantity", "buy_value", "sell_value", "profit"]
    return (lots.groupBy("source_file", "term", "symbol")
            .agg(F.count(F.lit(1)).alias("lots"),
                 *[F.coalesce(F.sum(m), F.lit(0)).cast(MONEY).alias(m) for m in measures]))


def total_profit(grid: DataFrame, gains: DataFrame) -> DataFrame:
    """Long-term profit per accepted tax report, 0 when it has no long lots."""
    accepted = (has_marker(_tax_sheets(grid).where(F.col("sheet_no") == 0), STOP_MARKER)
                .where(F.col("has_marker")).select("source_file"))
    per_report = gains.groupBy("source_file").agg(F.sum("profit").alias("profit"))
    return (accepted.join(per_report, "source_file", "left")
            .select("source_file", F.coalesce("profit", F.lit(0)).cast(MONEY).alias("profit")))


def equity_sheet_rows(grid: DataFrame) -> DataFrame:
    return _tax_sheets(grid).where(F.col("sheet") == "Equity")


def split_sections(grid: DataFrame) -> DataFrame:
    """Rows of the Equity sheets labelled with the nearest marker above them."""
    return label_sections(equity_sheet_rows(grid), SECTION_MARKERS).select(
        "source_file", "row_no", "section", "cells")


def tax_section_summary(grid: DataFrame) -> DataFrame:
    """The Intraday, Short Term and Long Term blocks of each Equity sheet as one table."""
    sections = split_at_first_markers(equity_sheet_rows(grid), SECTION_MARKERS)
    table = promote_header(sections, ["source_file", "sheet_no", "section"], FIRST_CELL, LAST_CELL)
    return table.select(
        "source_file", "section", "row_no", by_name("Symbol").alias("symbol"),
        decimal_numeral(by_name("Quantity")).alias("quantity"),
        decimal_numeral(by_name("Buy Value")).alias("buy_value"),
        decimal_numeral(by_name("Sell Value")).alias("sell_value"),
        decimal_numeral(by_name("Realized P&L")).alias("realized_pnl"))


def gains_reconciliation(summary: DataFrame, gains: DataFrame) -> DataFrame:
    """Long-term summary rows beside the lot totals of the same report and symbol."""
    eq = summary.where(F.col("section") == "Long Term Trades").select(
        "source_file", "row_no", "symbol", F.col("quantity").alias("quantity_eq"),
        F.col("buy_value").alias("buy_value_eq"), F.col("sell_value").alias("sell_value_eq"),
        "realized_pnl")
    tr = gains.select("source_file", "symbol", F.col("quantity").alias("quantity_tr"),
                      F.col("buy_value").alias("buy_value_tr"),
                      F.col("sell_value").alias("sell_value_tr"), "profit")
    return eq.join(tr, ["source_file", "symbol"]).select(
        "source_file", "row_no", "symbol", "quantity_eq", "buy_value_eq", "sell_value_eq",
        "realized_pnl", "quantity_tr", "buy_value_tr", "sell_value_tr", "profit")


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables


def _grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workbook_rows")


def tax_lots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tax_lots(_grid(spark, data_dir))


def long_term_gains_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return long_term_gains(tax_lots(_grid(spark, data_dir)))


def total_profit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    grid = _grid(spark, data_dir)
    return total_profit(grid, long_term_gains(tax_lots(grid)))


def tax_workbook_gains_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gains per report, term and symbol straight from the workbook files.

    Reports without the stop marker are listed in the stored table ``rejected_reports``.
    """
    files = read_table(spark, data_dir, "workbook_files").where(F.col("path").startswith(TAX_PREFIX))
    grid = materialize(decode_workbooks(files).where(F.col("sheet_no") == 0), "tax_workbooks")
    write_parquet(rejected_tax_reports(grid), f"{job_folder(spark, 'tax_workbook_gains')}/rejected_reports",
                  mode="overwrite")
    return gains_by_term(tax_lots(grid))


def tax_section_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tax_section_summary(_grid(spark, data_dir))


def gains_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    grid = _grid(spark, data_dir)
    return gains_reconciliation(tax_section_summary(grid), long_term_gains(tax_lots(grid)))


def cut_at_marker_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return exits_sheet_rows(_grid(spark, data_dir)).select(
        "source_file", "sheet_no", "sheet", "row_no", "cells")


def split_sections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_sections(_grid(spark, data_dir))


def slice_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top rows of every sheet up to and including position 5."""
    return slice_rows(_grid(spark, data_dir), end=5).select(
        "source_file", "sheet_no", "sheet", "row_no", "cells")
