"""Bond holdings workbooks: purchases, repayments and the bond dimension.

Input is ``workbook_rows``. A bond workbook (``source_file`` under
``bonds/``) has three table-style sheets: ``Transactions`` (purchases),
``Bonds`` (the dimension) and ``Repayment``. Each sheet's first row is its
header; cells are read by exact header text. Joins between the sheets stay
inside one workbook (``source_file`` is part of every join key), so the
work spreads over workbooks and bonds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fintally.functions import decimal_numeral, fiscal_year_label, integer_numeral, iso_date
from fintally.functions.returns import annual_return
from fintally.operators.grids import by_name, sheet_records
from fintally.sinks.files import write_parquet
from fintally.sources.tables import job_folder, materialize, read_table
from fintally.sources.workbooks import decode_workbooks

BOND_PREFIX = "bonds/"
MONEY = "decimal(18,2)"


def _sheet(grid: DataFrame, name: str) -> DataFrame:
    return sheet_records(grid.where(F.col("source_file").startswith(BOND_PREFIX)
                                    & (F.col("sheet") == name)))


def purchases(grid: DataFrame) -> DataFrame:
    """Transactions records of every bond workbook, with their 0-based index."""
    return _sheet(grid, "Transactions").select(
        "source_file", F.col("index").cast("bigint").alias("index"),
        by_name("ISIN Code").alias("isin_code"),
        integer_numeral(by_name("Number Of Units")).alias("units"),
        decimal_numeral(by_name("Invested Amount")).alias("invested_amount"),
        iso_date(by_name("Date of Investment")).alias("investment_date"),
        by_name("Account").alias("account"))


def bond_dimension(grid: DataFrame) -> DataFrame:
    """Bonds records: ISIN, name and maturity date."""
    return _sheet(grid, "Bonds").select(
        "source_file", by_name("ISIN").alias("isin"), by_name("Bond Name").alias("bond_name"),
        iso_date(by_name("Maturity Date")).alias("maturity_date"))


def repayments(grid: DataFrame) -> DataFrame:
    """Repayment records with their 0-based index."""
    return _sheet(grid, "Repayment").select(
        "source_file", F.col("index").cast("bigint").alias("index"),
        by_name("Bond ID").alias("bond_id"),
        iso_date(by_name("Dates")).alias("repayment_date"),
        decimal_numeral(by_name("Interest payment")).alias("interest_payment"),
        decimal_numeral(by_name("Principal Repaid")).alias("principal_repaid"))


def bond_purchases(grid: DataFrame) -> DataFrame:
    """Every purchase with its bond's name and maturity; unknown bonds keep NULLs."""
    p = purchases(grid)
    b = bond_dimension(grid).withColumnRenamed("source_file", "_b_file")
    return (p.join(b, (p["source_file"] == b["_b_file"]) & (p["isin_code"] == b["isin"]), "left")
            .select("source_file", "index", "isin", "bond_name", "maturity_date", "units",
                    "invested_amount", "investment_date", "account"))


def bond_repayments(grid: DataFrame) -> DataFrame:
    """Every repayment with its bond's name and interest + principal received."""
    r = repayments(grid)
    b = (bond_dimension(grid).select(F.col("source_file").alias("_b_file"),
                                     F.col("isin").alias("_b_isin"), "bond_name"))
    return (r.join(b, (r["source_file"] == b["_b_file"]) & (r["bond_id"] == b["_b_isin"]), "left")
            .select("source_file", "index", F.col("bond_id").alias("isin"), "bond_name",
                    "repayment_date", "interest_payment", "principal_repaid",
                    (F.col("interest_payment") + F.col("principal_repaid")).cast(MONEY)
                    .alias("total_payment_received")))


def bond_cashflows(grid: DataFrame) -> DataFrame:
    """Each repayment beside every purchase of the same bond in the same workbook.

    Repayment amounts repeat once per purchase, so they must not be summed
    across purchases.
    """
    r = bond_repayments(grid).withColumnRenamed("index", "repayment_index")
    p = bond_purchases(grid).select(
        F.col("source_file").alias("_p_file"), F.col("isin").alias("_p_isin"),
        F.col("index").alias("purchase_index"), "units", "invested_amount", "investment_date",
        "account")
    return (r.join(p, (r["source_file"] == p["_p_file"]) & (r["isin"] == p["_p_isin"]))
            .select("source_file", "repayment_index", "isin", "bond_name", "repayment_date",
                    "interest_payment", "principal_repaid", "total_payment_received",
                    "purchase_index", "units", "invested_amount", "investment_date", "account")
            .orderBy(F.col("repayment_date").asc_nulls_first()))


def bond_income_by_year(grid: DataFrame) -> DataFrame:
    """Interest and principal per workbook, bond and April-to-March year."""
    return (repayments(grid)
            .groupBy("source_file", F.col("bond_id").alias("isin"),
                     fiscal_year_label("repayment_date").alias("financial_year"))
            .agg(F.sum("interest_payment").cast(MONEY).alias("interest"),
                 F.sum("principal_repaid").cast(MONEY).alias("principal"),
                 F.count(F.lit(1)).alias("payments")))


def bond_holdings_by_account(grid: DataFrame) -> DataFrame:
    """Units and amount invested per account and bond across all workbooks."""
    return (purchases(grid)
            .groupBy("account", "isin_code")
            .agg(F.sum("units").cast("bigint").alias("units"),
                 F.sum("invested_amount").cast(MONEY).alias("invested_amount"),
                 F.count(F.lit(1)).alias("purchases"),
                 F.countDistinct("source_file").alias("workbooks"),
                 F.min("investment_date").alias("first_investment")))


def bond_annual_returns(grid: DataFrame) -> DataFrame:
    """Money invested and received, and the annual return, of every bond bought in each workbook.

    Blank amounts count 0. Payments without a date are in the sums but not in the
    return. Repayments that name no bond belong to none.
    """
    zero = F.lit(0).cast(MONEY)
    paid = purchases(grid).select("source_file", F.col("isin_code").alias("isin"), F.lit(True).alias("bought"),
                                  F.col("investment_date").alias("day"),
                                  F.coalesce("invested_amount", zero).alias("amount"))
    got = repayments(grid).where(F.col("bond_id").isNotNull()).select(
        "source_file", F.col("bond_id").alias("isin"), F.lit(False).alias("bought"),
        F.col("repayment_date").alias("day"),
        (F.coalesce("interest_payment", zero) + F.coalesce("principal_repaid", zero)).cast(MONEY).alias("amount"))
    bought = F.col("bought")
    flow = F.struct(F.unix_date("day").alias("day"),
                    F.when(bought, -F.col("amount")).otherwise(F.col("amount")).cast("double").alias("amount"))
    return (paid.unionByName(got).groupBy("source_file", "isin")
            .agg(F.coalesce(F.sum(F.when(bought, F.col("amount"))), zero).cast(MONEY).alias("invested"),
                 F.coalesce(F.sum(F.when(~bought, F.col("amount"))), zero).cast(MONEY).alias("received"),
                 F.min(F.when(bought, F.col("day"))).alias("first_purchase"),
                 F.max(F.when(~bought, F.col("day"))).alias("last_repayment"),
                 F.collect_list(F.when(F.col("day").isNotNull(), flow)).alias("flows"),
                 F.bool_or(bought).alias("held"))
            .where("held")
            .select("source_file", "isin", "invested", "received", "first_purchase", "last_repayment",
                    annual_return(F.col("flows")).alias("annual_return")))


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables


def _grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workbook_rows")


def bond_workbook_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the bond dimension, the purchases fact and the repayments fact.

    Each table is replaced with its new rows and schema; the stored
    purchases are returned.
    """
    grid = _grid(spark, data_dir)
    root = job_folder(spark, "bond_workbook_load")
    write_parquet(bond_dimension(grid), f"{root}/bonds", mode="overwrite")
    write_parquet(repayments(grid), f"{root}/repayments", mode="overwrite")
    return write_parquet(purchases(grid), f"{root}/purchases", mode="overwrite")


def bond_purchases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bond_purchases(_grid(spark, data_dir))


def bond_repayments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bond_repayments(_grid(spark, data_dir))


def bond_cashflows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bond_cashflows(_grid(spark, data_dir))


def bond_income_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bond_income_by_year(_grid(spark, data_dir))


def bond_holdings_by_account_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bond_holdings_by_account(_grid(spark, data_dir))


def bond_annual_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns of all bonds straight from the workbook files."""
    files = read_table(spark, data_dir, "workbook_files").where(F.col("path").startswith(BOND_PREFIX))
    return bond_annual_returns(materialize(decode_workbooks(files, ["Transactions", "Repayment"]), "bond_workbooks"))
