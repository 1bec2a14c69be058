"""Calendars and gap-free balance histories from cleaned statements.

The straightforward formulation is a day calendar left-joined to each account's
transactions, with the balance carried forward over empty days. Done
literally, that means one window over all rows of an account, and one busy
account ends up in a single task. Here the history is assembled from two
parts instead:

* transaction rows, passed through unchanged (no shuffle at all), and
* filled rows for days without transactions, generated from one row per
  (account, day with transactions) holding that day's closing balance.

Only the second, small table (at most one row per account and day) is
windowed by account, so the size of the largest account no longer matters.
The calendar itself is bounded: two-digit years map into 1969-2068, so it
never exceeds about 36,500 days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fintally.functions import fiscal_year_label
from fintally.operators.ordering import forward_fill, running_aggregates, sequence_number
from fintally.plans.statements import CLEAN_STATEMENTS_CTE, accepted_statements
from fintally.sources.tables import materialize, read_table

MONEY = "decimal(18,2)"
CALENDAR_END = dt.date(2030, 12, 31)
AS_OF = dt.date(2025, 4, 1)
LEDGER_COLUMNS = ["account", "date", "source_file", "row_no", "debit", "credit", "balance"]


def _date(d: dt.date | str) -> Column:
    return F.lit(d if isinstance(d, str) else d.isoformat()).cast("date")


def with_calendar_parts(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add day, month, year and the April-to-March financial year label."""
    d = F.col(date_col)
    return df.select(d.alias("date"),
                     F.dayofmonth(d).alias("day"), F.month(d).alias("month"),
                     F.year(d).alias("year"), fiscal_year_label(d).alias("financial_year"))


def calendar_dimension(statements: DataFrame, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from the earliest transaction to ``end``, both included."""
    start = statements.agg(F.min("date").alias("start"))
    days = start.select(F.explode(
        F.when(F.col("start") <= _date(end), F.sequence(F.col("start"), _date(end)))
    ).alias("date"))
    return with_calendar_parts(days)


def calendar_new_dates(statements: DataFrame, calendar_end: dt.date) -> DataFrame:
    """Distinct transaction dates past the end of an existing calendar."""
    return with_calendar_parts(
        statements.where(F.col("date") > _date(calendar_end)).select("date").distinct())


def _filled_days(statements: DataFrame, as_of: dt.date, end: dt.date) -> DataFrame:
    """Days without transactions per account, with the closing balance before them.

    Returns (account, date, carry) where carry is the balance of the last row
    on the nearest earlier transaction day, NULL when there is none.
    Everything comes from one aggregation of the statements to one row per
    (account, day); the calendar start, each account's first day and the
    gaps between transaction days are all read from that small table.
    """
    last_day = F.least(F.date_sub(_date(as_of), 1), _date(end))
    days = (statements.groupBy("account", "date")
            .agg(F.max_by("balance", F.struct("source_file", "row_no")).alias("close")))
    closes = days.where(F.col("date").isNotNull() & (F.col("date") <= last_day))
    w = Window.partitionBy("account").orderBy("date")
    gap_start = F.date_add("date", 1)
    gap_end = F.date_sub(F.coalesce(F.col("next"), F.date_add(last_day, 1)), 1)
    # sequence() counts backwards when start > end, so empty gaps must give NULL
    gaps_after = closes.withColumn("next", F.lead("date").over(w)).select(
        "account",
        F.explode(F.when(gap_start <= gap_end, F.sequence(gap_start, gap_end))).alias("date"),
        F.col("close").alias("carry"))
    # one row per account; the calendar start is one value for all of them, so
    # every account's leading days are created where its row is
    firsts = (days.groupBy("account")
              .agg(F.min(F.when(F.col("date") <= last_day, F.col("date"))).alias("first"))
              .withColumn("start", days.select(F.min("date")).scalar()))
    leading_end = F.date_sub(F.coalesce(F.col("first"), F.date_add(last_day, 1)), 1)
    gaps_before = firsts.select(
        "account",
        F.explode(F.when(F.col("start") <= leading_end,
                         F.sequence(F.col("start"), leading_end))).alias("date"),
        F.lit(None).cast(MONEY).alias("carry"))
    return gaps_after.unionByName(gaps_before)


def calendar_densify(statements: DataFrame, as_of: dt.date = AS_OF,
                     end: dt.date = CALENDAR_END) -> DataFrame:
    """Every account on every calendar day before ``as_of``.

    Days with transactions keep one row per transaction; empty days get one
    row with NULL source_file, row_no, debit, credit and balance.
    """
    last_day = F.least(F.date_sub(_date(as_of), 1), _date(end))
    tx = statements.where(F.col("date").isNotNull() & (F.col("date") <= last_day)).select(*LEDGER_COLUMNS)
    empty = _filled_days(statements, as_of, end).select(
        "account", "date", F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("bigint").alias("row_no"), F.lit(None).cast(MONEY).alias("debit"),
        F.lit(None).cast(MONEY).alias("credit"), F.lit(None).cast(MONEY).alias("balance"))
    return tx.unionByName(empty)


def balance_forward_fill(densified: DataFrame) -> DataFrame:
    """Carry each account's last known balance over NULL balances.

    Order is date, then source_file, then row_no; a balance stays NULL when
    the account has none earlier.
    """
    return forward_fill(densified, "balance", ["account"], "date", ["source_file", "row_no"])


def daily_ledger(statements: DataFrame, as_of: dt.date = AS_OF,
                 end: dt.date = CALENDAR_END) -> DataFrame:
    """Gap-free history: every transaction plus one row per empty account day.

    Empty days have zero debit and credit and the account's last balance
    before that day (0 before its first transaction).
    """
    last_day = F.least(F.date_sub(_date(as_of), 1), _date(end))
    tx = statements.where(F.col("date").isNotNull() & (F.col("date") <= last_day)).select(*LEDGER_COLUMNS)
    zero = F.lit(0).cast(MONEY)
    filled = _filled_days(statements, as_of, end).select(
        "account", "date", F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("bigint").alias("row_no"), zero.alias("debit"), zero.alias("credit"),
        F.coalesce("carry", zero).alias("balance"))
    return tx.unionByName(filled)


def daily_balance(ledger: DataFrame) -> DataFrame:
    """The ledger without its flow columns, at the same grain."""
    return ledger.select("account", "date", "source_file", "row_no", "balance")


def latest_balances(statements: DataFrame, as_of: dt.date = AS_OF,
                    end: dt.date = CALENDAR_END) -> DataFrame:
    """Balance of each account at the end of the day before ``as_of``.

    This is the last day of :func:`daily_ledger`, read off each account's last transaction
    by then: its balance, or 0 where an earlier balance is missing or there is none.
    """
    day = F.date_sub(_date(as_of), 1)
    in_time = F.col("date") <= day
    last = (statements.groupBy("account")
            .agg(F.max(F.when(in_time, F.col("date"))).alias("last_transaction_date"),
                 F.max_by(F.struct("balance"), F.when(in_time, F.struct("date", "source_file", "row_no"))).alias("_last")))
    carried = F.coalesce("_last.balance", F.lit(0).cast(MONEY))
    started = statements.select(F.min("date")).scalar() <= day
    return last.where(started & (day <= _date(end))).select(
        "account", day.alias("balance_date"),
        F.when(F.col("last_transaction_date") == day, F.col("_last.balance")).otherwise(carried).alias("balance"),
        "last_transaction_date")


def earliest_statement_date(statements: DataFrame) -> DataFrame:
    """First and last transaction date and line count per account."""
    return statements.groupBy("account").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("lines"))


def statement_row_numbers(statements: DataFrame) -> DataFrame:
    """Number all rows 1..n by date (NULL first), source_file, row_no, without
    moving them through a single partition."""
    order = [F.col("date").asc_nulls_first(), F.col("source_file").asc(), F.col("row_no").asc()]
    return sequence_number(statements.select("source_file", "row_no", "account", "date"), order,
                           stage_input=True)


def monthly_cash_flow(statements: DataFrame) -> DataFrame:
    """Monthly debits, credits, net flow, line count and closing balance per account."""
    return (statements.where(F.col("date").isNotNull())
            .groupBy("account", F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(F.sum("debit").cast(MONEY).alias("total_debit"),
                 F.sum("credit").cast(MONEY).alias("total_credit"),
                 F.count(F.lit(1)).alias("lines"),
                 F.max_by("balance", F.struct("date", "source_file", "row_no")).alias("closing_balance"))
            .select("account", "year", "month", "total_debit", "total_credit",
                    (F.col("total_credit") - F.col("total_debit")).cast(MONEY).alias("net"),
                    "lines", "closing_balance"))


def fiscal_year_cash_flow(statements: DataFrame) -> DataFrame:
    """Debit and credit totals per account and April-to-March financial year."""
    return (statements.where(F.col("date").isNotNull())
            .groupBy("account", fiscal_year_label("date").alias("financial_year"))
            .agg(F.sum("debit").cast(MONEY).alias("total_debit"),
                 F.sum("credit").cast(MONEY).alias("total_credit"),
                 F.count(F.lit(1)).alias("lines")))


def balance_continuity_breaks(statements: DataFrame) -> DataFrame:
    """Lines whose balance is not the previous line's balance plus credit minus debit.

    Rows are compared within their own file in row_no order. The previous
    balance comes from :func:`running_aggregates` (last value, current row
    excluded), so even one very large file is spread over many tasks.
    """
    prev = running_aggregates(
        statements.select("source_file", "row_no", "account", "debit", "credit", "balance"),
        ["source_file"], [F.col("row_no").asc()], {"_prev": ("last", "balance", True)},
        stage_input=True)
    return (prev
            .select("source_file", "row_no", "account", "balance",
                    (F.col("_prev") + F.col("credit") - F.col("debit")).cast(MONEY).alias("expected_balance"))
            .where(F.col("expected_balance").isNotNull()
                   & (F.col("expected_balance") != F.col("balance")))
            .select("source_file", "row_no", "account", "expected_balance", "balance"))


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables


def _statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted_statements(read_table(spark, data_dir, "statement_lines"))


def _staged_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned statements stored once, for jobs that read them in several branches."""
    return materialize(_statements(spark, data_dir).select(*LEDGER_COLUMNS), "statements")


def calendar_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar_dimension(_statements(spark, data_dir))


def calendar_new_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar_new_dates(_statements(spark, data_dir), dt.date(2023, 12, 31))


def calendar_densify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar_densify(_staged_statements(spark, data_dir))


def balance_forward_fill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance_forward_fill(calendar_densify(_staged_statements(spark, data_dir)))


def daily_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ledger as the temporary view ``daily_ledger`` and query it."""
    daily_ledger(_staged_statements(spark, data_dir)).createOrReplaceTempView("daily_ledger")
    return spark.sql("SELECT account, date, source_file, row_no, debit, credit, balance FROM daily_ledger")


def daily_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the balance view ``daily_balance`` next to the ledger view and query it."""
    daily_balance(daily_ledger(_staged_statements(spark, data_dir))).createOrReplaceTempView("daily_balance")
    return spark.sql("SELECT account, date, source_file, row_no, balance FROM daily_balance")


def latest_balances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_balances(_staged_statements(spark, data_dir))


def earliest_statement_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return earliest_statement_date(_statements(spark, data_dir))


def statement_row_numbers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return statement_row_numbers(_statements(spark, data_dir))


def monthly_cash_flow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_cash_flow(_statements(spark, data_dir))


def fiscal_year_cash_flow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fiscal_year_cash_flow(_statements(spark, data_dir))


def balance_continuity_breaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance_continuity_breaks(_statements(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): the literal calendar-join formulation, used
# to check the gap-based plans above.


_CAL = """
bounds AS (SELECT MIN(date) AS start FROM clean),
calendar AS (
  SELECT CAST(d AS DATE) AS date FROM bounds,
  generate_series(bounds.start, DATE '2030-12-31', INTERVAL 1 DAY) AS g(d)
  WHERE bounds.start <= DATE '2030-12-31')"""

_FY = "'FY ' || year(date - INTERVAL 3 MONTH) || ' - ' || (year(date - INTERVAL 3 MONTH) + 1)"

CALENDAR_DIMENSION_SQL = f"""WITH {CLEAN_STATEMENTS_CTE}, {_CAL}
SELECT date, CAST(day(date) AS INTEGER) AS day, CAST(month(date) AS INTEGER) AS month,
       CAST(year(date) AS INTEGER) AS year, {_FY} AS financial_year FROM calendar"""

CALENDAR_NEW_DATES_SQL = f"""WITH {CLEAN_STATEMENTS_CTE}
SELECT DISTINCT date, CAST(day(date) AS INTEGER) AS day, CAST(month(date) AS INTEGER) AS month,
       CAST(year(date) AS INTEGER) AS year, {_FY} AS financial_year
FROM clean WHERE date > DATE '2023-12-31'"""

CALENDAR_DENSIFY_SQL = f"""WITH {CLEAN_STATEMENTS_CTE}, {_CAL},
accounts AS (SELECT DISTINCT account FROM clean)
SELECT a.account, c.date, t.source_file, t.row_no, t.debit, t.credit, t.balance
FROM accounts a CROSS JOIN calendar c
LEFT JOIN clean t ON t.account = a.account AND t.date = c.date
WHERE c.date < DATE '2025-04-01'"""

BALANCE_FORWARD_FILL_SQL = f"""WITH {CLEAN_STATEMENTS_CTE}, {_CAL},
accounts AS (SELECT DISTINCT account FROM clean),
dense AS (
  SELECT a.account, c.date, t.source_file, t.row_no, t.debit, t.credit, t.balance
  FROM accounts a CROSS JOIN calendar c
  LEFT JOIN clean t ON t.account = a.account AND t.date = c.date
  WHERE c.date < DATE '2025-04-01')
SELECT account, date, source_file, row_no, debit, credit,
       last_value(balance IGNORE NULLS) OVER (PARTITION BY account ORDER BY date, source_file NULLS FIRST,
           row_no NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
FROM dense"""

DAILY_LEDGER_SQL = f"""WITH {CLEAN_STATEMENTS_CTE}, {_CAL},
accounts AS (SELECT DISTINCT account FROM clean),
dense AS (
  SELECT a.account, c.date, t.source_file, t.row_no, t.debit, t.credit, t.balance
  FROM accounts a CROSS JOIN calendar c
  LEFT JOIN clean t ON t.account = a.account AND t.date = c.date
  WHERE c.date < DATE '2025-04-01')
SELECT account, date, source_file, row_no,
       COALESCE(debit, 0)::DECIMAL(18,2) AS debit, COALESCE(credit, 0)::DECIMAL(18,2) AS credit,
       COALESCE(last_value(balance IGNORE NULLS) OVER (PARTITION BY account ORDER BY date,
           source_file NULLS FIRST, row_no NULLS FIRST
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)::DECIMAL(18,2) AS balance
FROM dense"""

DAILY_BALANCE_SQL = f"""SELECT account, date, source_file, row_no, balance FROM ({DAILY_LEDGER_SQL})"""

LATEST_BALANCES_SQL = f"""WITH l AS ({DAILY_LEDGER_SQL})
SELECT account, DATE '2025-03-31' AS balance_date,
       arg_max(balance, (COALESCE(source_file, ''), COALESCE(row_no, 0))) FILTER (WHERE date = DATE '2025-03-31')
         AS balance,
       MAX(date) FILTER (WHERE source_file IS NOT NULL) AS last_transaction_date
FROM l GROUP BY account"""

EARLIEST_STATEMENT_DATE_SQL = f"""WITH {CLEAN_STATEMENTS_CTE}
SELECT account, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(*) AS lines
FROM clean GROUP BY account"""

STATEMENT_ROW_NUMBERS_SQL = f"""WITH {CLEAN_STATEMENTS_CTE}
SELECT source_file, row_no, account, date,
       ROW_NUMBER() OVER (ORDER BY date NULLS FIRST, source_file, row_no) AS rn
FROM clean"""

MONTHLY_CASH_FLOW_SQL = f"""WITH {CLEAN_STATEMENTS_CTE}
SELECT account, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       SUM(debit)::DECIMAL(18,2) AS total_debit, SUM(credit)::DECIMAL(18,2) AS total_credit,
       (SUM(credit) - SUM(debit))::DECIMAL(18,2) AS net, COUNT(*) AS lines,
       arg_max(balance, (date, source_file, row_no)) AS closing_balance
FROM clean WHERE date IS NOT NULL GROUP BY 1, 2, 3"""

FISCAL_YEAR_CASH_FLOW_SQL = f"""WITH {CLEAN_STATEMENTS_CTE}
SELECT account, {_FY} AS financial_year,
       SUM(debit)::DECIMAL(18,2) AS total_debit, SUM(credit)::DECIMAL(18,2) AS total_credit,
       COUNT(*) AS lines
FROM clean WHERE date IS NOT NULL GROUP BY 1, 2"""

BALANCE_CONTINUITY_BREAKS_SQL = f"""WITH {CLEAN_STATEMENTS_CTE},
w AS (SELECT source_file, row_no, account, balance,
        (LAG(balance) OVER (PARTITION BY source_file ORDER BY row_no) + credit - debit)::DECIMAL(18,2)
          AS expected_balance FROM clean)
SELECT source_file, row_no, account, expected_balance, balance FROM w
WHERE expected_balance IS NOT NULL AND expected_balance <> balance"""
