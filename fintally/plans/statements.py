"""Cleaning bank statement lines of several banks in one job.

Input is ``statement_lines``: one row per data line of a statement CSV file,
cells as raw text, with ``source_file``, 1-based ``row_no`` and the account
folder name. The account prefix names the bank and with it the file layout
(its *dialect*):

* ``KBX-`` slash dialect: ``d/m/yy`` dates, blank empty amounts.
* ``RVL-`` dash dialect: ``d-Mon-yy`` dates, ``-`` as the empty amount.
* ``TNB-`` comma dialect: ``d-Mon-yy`` dates, digit-grouping commas.

Each cell is stripped of outer white space, then judged by its dialect's
rules. A cell that cannot be read rejects its whole file; files are judged
independently, so one bad export never stops the others. All of it is one
lazy plan: the dialect is a ``when`` over the prefix, not a loop over banks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fintally.functions import (blank_to_null, decimal_numeral, dmy_month_name_date, dmy_slash_date,
                                dmy_slash_shape_ok)
from fintally.operators.quality import missing_cell_counts, reject_files
from fintally.sinks.files import write_parquet, write_snapshot
from fintally.sources.tables import job_folder, materialize, read_table

MONEY = "decimal(18,2)"

# Account prefixes of the known banks and the dialect of their files.
SLASH_PREFIX = "KBX-"
DASH_PREFIX = "RVL-"
COMMA_PREFIX = "TNB-"
KNOWN_PREFIXES = [SLASH_PREFIX, DASH_PREFIX, COMMA_PREFIX]

RAW_CELLS = ["date", "description", "debit", "credit", "balance", "ref_no"]
# Cells that can get a file rejected.
JUDGED_CELLS = ["date", "debit", "credit", "balance"]
CLEAN_COLUMNS = ["account", "source_file", "row_no", "date", "description",
                 "debit", "credit", "balance"]


def is_known_account(account: Column | str = "account") -> Column:
    a = F.col(account) if isinstance(account, str) else account
    return (a.startswith(SLASH_PREFIX) | a.startswith(DASH_PREFIX) | a.startswith(COMMA_PREFIX))


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False)).cast("int")


def _checked_cells(lines: DataFrame) -> DataFrame:
    """Every known-bank line with its prepared cells and, per judged cell, its raw
    text and whether it rejects the file.

    The rules are applied in three projections (strip, prepare per dialect,
    judge), so every regular expression runs once per cell and the generated
    code stays small.
    """
    acct = F.col("account")
    slash, dash, comma = (acct.startswith(p) for p in (SLASH_PREFIX, DASH_PREFIX, COMMA_PREFIX))
    stripped = lines.where(is_known_account()).select(
        "account", "source_file", "row_no", *[F.col(c).alias(f"raw_{c}") for c in JUDGED_CELLS],
        blank_to_null("date").alias("d"), blank_to_null("description").alias("description"),
        blank_to_null("debit").alias("dr"), blank_to_null("credit").alias("cr"),
        blank_to_null("balance").alias("bal"))

    def flow(c: str) -> Column:
        # dash dialect: every '-' becomes '0'; comma dialect: commas are removed
        return (F.when(dash, F.translate(c, "-", "0"))
                .when(comma, F.nullif(F.translate(c, ",", ""), F.lit("")))
                .otherwise(F.col(c)))

    prepared = stripped.select(
        "*",
        flow("dr").alias("dr2"), flow("cr").alias("cr2"),
        F.when(comma, F.translate("bal", ",", "")).otherwise(F.col("bal")).alias("bal2"),
        F.when(slash, dmy_slash_date("d")).otherwise(dmy_month_name_date("d")).alias("pd"))
    def readable(c: str) -> Column:  # numerals too large to store count as bad cells too
        return F.when(F.col(c).isNotNull(), decimal_numeral(c).isNotNull())

    judged = prepared.select("*", readable("dr2").alias("dr_ok"), readable("cr2").alias("cr_ok"),
                             readable("bal2").alias("bal_ok"))
    return judged.withColumns({
        "date_rejects": F.col("pd").isNull() & (F.col("d").isNotNull() | comma),
        "debit_rejects": dash & ~F.coalesce("dr_ok", F.lit(False)),
        "credit_rejects": dash & ~F.coalesce("cr_ok", F.lit(False)),
        "balance_rejects": ~F.coalesce("bal_ok", F.lit(False))})


def judge_lines(lines: DataFrame) -> DataFrame:
    """Clean every known-bank line and count the cells that reject its file.

    Returns the clean columns plus ``bad_date_cells``, ``bad_amount_cells``,
    ``zeroed_cells`` and ``sign_dropped_cells`` per line. Lines of unknown
    accounts are left out (see :func:`unknown_account_lines`).
    """
    numerals = _checked_cells(lines)
    dash = F.col("account").startswith(DASH_PREFIX)
    zero = F.lit(0).cast(MONEY)

    def amount(c: str, ok: str) -> Column:
        value = F.when(F.col(ok), F.col(c).try_cast(MONEY))
        return F.when(dash, value).otherwise(F.coalesce(value, zero))

    def zeroed(c: str, ok: str) -> Column:
        return _flag(~dash & F.col(c).isNotNull() & (F.col(c) != "-") & ~F.col(ok))

    return numerals.select(
        "account", "source_file", "row_no", F.col("pd").alias("date"), "description",
        amount("dr2", "dr_ok").alias("debit"), amount("cr2", "cr_ok").alias("credit"),
        F.when(F.col("bal_ok"), F.col("bal2").try_cast(MONEY)).alias("balance"),
        _flag(F.col("date_rejects")).alias("bad_date_cells"),
        (_flag(F.col("balance_rejects")) + _flag(F.col("debit_rejects")) + _flag(F.col("credit_rejects"))
         ).alias("bad_amount_cells"),
        (zeroed("dr2", "dr_ok") + zeroed("cr2", "cr_ok")).alias("zeroed_cells"),
        (_flag(dash & F.col("dr").rlike("^-[0-9]")) + _flag(dash & F.col("cr").rlike("^-[0-9]"))
         ).alias("sign_dropped_cells"))


def statement_rejecting_cells(lines: DataFrame) -> DataFrame:
    """Every cell that gets its file rejected, with its text as it stands in the file."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"raw_{c}").alias("raw_text"),
                               F.col(f"{c}_rejects").alias("rejects")) for c in JUDGED_CELLS])
    return (_checked_cells(lines)
            .select("source_file", "row_no", "account", F.explode(F.filter(cells, lambda c: c.rejects)).alias("cell"))
            .select("source_file", "row_no", "account", "cell.column_name", "cell.raw_text"))


def statement_lost_values(lines: DataFrame) -> DataFrame:
    """Accepted lines whose date or amount is missing after cleaning, with the raw cells.

    A blank date is kept as missing. An amount is lost where a cell was no numeral and became 0, or
    where neither side of the line holds any amount.
    """
    cells = _checked_cells(lines)
    dash = F.col("account").startswith(DASH_PREFIX)
    # the dash dialect's own '-' has been turned into 0 here
    flows = {c: F.when(dash, F.col(c)).otherwise(F.col(f"{c}2")) for c in ("dr", "cr")}
    empty = [F.coalesce(flow, F.lit("-")) == "-" for flow in flows.values()]
    junk = [~dash & ~blank & ~F.coalesce(f"{c}_ok", F.lit(False)) for c, blank in zip(flows, empty)]
    rejects = F.greatest(*[F.coalesce(f"{c}_rejects", F.lit(False)) for c in JUDGED_CELLS])
    marked = cells.select("source_file", "row_no", "account", F.col("pd").isNull().alias("date_lost"),
                          (junk[0] | junk[1] | (empty[0] & empty[1])).alias("amount_lost"),
                          *[F.col(f"raw_{c}").alias(f"{c}_text") for c in ("date", "debit", "credit")], rejects.alias("_rejects"))
    return reject_files(marked, "_rejects").where("date_lost OR amount_lost").drop("_rejects")


def accepted_from_judged(judged: DataFrame) -> DataFrame:
    """Cleaned lines of every file without a rejecting cell, from judged lines."""
    bad = (F.col("bad_date_cells") + F.col("bad_amount_cells")) > 0
    return reject_files(judged, bad).select(*CLEAN_COLUMNS)


def accepted_statements(lines: DataFrame, prefix: str | None = None) -> DataFrame:
    """Cleaned lines of every accepted file (optionally of one bank only)."""
    return accepted_from_judged(
        judge_lines(lines if prefix is None else lines.where(F.col("account").startswith(prefix))))


def statement_slash_dialect(lines: DataFrame) -> DataFrame:
    return accepted_statements(lines, SLASH_PREFIX)


def statement_dash_dialect(lines: DataFrame) -> DataFrame:
    return accepted_statements(lines, DASH_PREFIX)


def statement_comma_dialect(lines: DataFrame) -> DataFrame:
    return accepted_statements(lines, COMMA_PREFIX)


def statement_file_report(lines: DataFrame) -> DataFrame:
    """Per known-bank file: lines, bad cells by kind and whether it is accepted."""
    return file_report_from_judged(judge_lines(lines))


def file_report_from_judged(judged: DataFrame) -> DataFrame:
    """The per-file report from judged lines."""
    return (judged
            .groupBy("account", "source_file")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("bad_date_cells").cast("bigint").alias("bad_date_cells"),
                 F.sum("bad_amount_cells").cast("bigint").alias("bad_amount_cells"),
                 F.sum("zeroed_cells").cast("bigint").alias("zeroed_cells"),
                 F.sum("sign_dropped_cells").cast("bigint").alias("sign_dropped_cells"))
            .withColumn("accepted", (F.col("bad_date_cells") + F.col("bad_amount_cells")) == 0))


def unknown_account_lines(lines: DataFrame) -> DataFrame:
    """Raw lines of folders that belong to no known bank, unchanged."""
    return lines.where(~is_known_account()).select(
        "source_file", "row_no", "account", *RAW_CELLS)


def overlapping_export_lines(statements: DataFrame) -> DataFrame:
    """Cleaned lines whose content appears in two or more files of one account.

    Most lines occur once. They are told apart by counting a hash of each content, so only repeated
    lines are grouped by their whole content. The statements are read twice.
    """
    content = ["account", "date", "description", "debit", "credit", "balance"]
    hashed = statements.withColumn("_content", F.xxhash64(*content))
    repeated = hashed.groupBy("_content").count().where("count > 1").select("_content")
    return (hashed.join(repeated.hint("shuffle_hash"), "_content", "left_semi").groupBy(*content)
            .agg(F.countDistinct("source_file").alias("files"),
                 F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("files") >= 2))


def statement_null_audit(lines: DataFrame) -> DataFrame:
    """Missing (NULL or white-space only) cells per raw column and in total."""
    return missing_cell_counts(lines, RAW_CELLS, lambda c: blank_to_null(c).isNull())


def invalid_date_rows(lines: DataFrame) -> DataFrame:
    """Slash-dialect lines whose stripped date is not exactly dd/mm/yy in shape."""
    return (lines.where(F.col("account").startswith(SLASH_PREFIX))
            .where(~dmy_slash_shape_ok(blank_to_null("date")))
            .select("source_file", "row_no", "account", "date"))


def lenient_date_column(lines: DataFrame) -> DataFrame:
    """Slash-dialect dates parsed leniently: anything unreadable becomes NULL."""
    return (lines.where(F.col("account").startswith(SLASH_PREFIX))
            .select("source_file", "row_no", "date",
                    dmy_slash_date(blank_to_null("date")).alias("parsed_date")))


# Header names of the raw statement exports for each raw cell.
EXPORT_HEADERS = {"date": "Date", "description": "Description", "debit": "Debit",
                  "credit": "Credit", "balance": "Balance", "ref_no": "Ref No"}
REQUIRED_CELLS = ["date", "description", "debit", "credit", "balance"]


def scan_statement_folders(spark: SparkSession, root: str, relative_to: str | None = None,
                           exclude_folders: tuple[str, ...] = ("backup",)) -> DataFrame:
    """Read every account folder of CSV exports under ``root`` into raw lines.

    Columns are picked by each file's own header, so exports with another
    column order or extra columns read correctly. Returns the raw line layout
    (source_file, row_no, account and the text cells) plus ``missing_columns``.
    """
    from fintally.sources.csv_files import read_csv_by_header

    raw = read_csv_by_header(spark, root, list(EXPORT_HEADERS.values()),
                             exclude_folders=exclude_folders, relative_to=relative_to)
    return raw.select("source_file", "row_no", "account",
                      *[F.col(f"`{h}`").alias(c) for c, h in EXPORT_HEADERS.items()],
                      "missing_columns")


def consolidate_statement_folders(spark: SparkSession, root: str, output_root: str,
                                  run_date: dt.date, relative_to: str | None = None) -> DataFrame:
    """Consolidate raw export folders: scan, reject, clean and publish.

    A file whose header lacks a required column is rejected whole, like a
    file with a bad cell. Writes ``file_report`` (with the missing columns),
    ``unknown_lines`` and the accepted rows as the snapshot of ``run_date``;
    returns the stored snapshot rows.
    """
    raw = scan_statement_folders(spark, root, relative_to)
    required = F.array(*[F.lit(EXPORT_HEADERS[c]) for c in REQUIRED_CELLS])
    lacking = F.size(F.array_intersect("missing_columns", required)) > 0
    complete = raw.where(~lacking).drop("missing_columns")
    incomplete = (raw.where(lacking)
                  .groupBy("account", "source_file")
                  .agg(F.count(F.lit(1)).alias("lines"), F.first("missing_columns").alias("missing_columns")))
    per_file = raw.groupBy("source_file").agg(F.first("missing_columns").alias("missing_columns"))
    judged = materialize(judge_lines(complete), "judged_statements")
    report = (file_report_from_judged(judged).join(per_file, "source_file", "left")
              .unionByName(incomplete.select(
                  "account", "source_file", "lines",
                  *[F.lit(None).cast("bigint").alias(c) for c in
                    ("bad_date_cells", "bad_amount_cells", "zeroed_cells", "sign_dropped_cells")],
                  F.lit(False).alias("accepted"), "missing_columns")))
    write_parquet(report.where(is_known_account()), f"{output_root}/file_report", mode="overwrite")
    write_parquet(unknown_account_lines(complete), f"{output_root}/unknown_lines", mode="overwrite")
    return write_snapshot(accepted_from_judged(judged), f"{output_root}/snapshots",
                          run_date).select(*CLEAN_COLUMNS)


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "statement_lines")


def consolidate_statements_job(spark: SparkSession, data_dir: str,
                               run_date: dt.date | None = None) -> DataFrame:
    """Clean all accounts, publish the file report, the unknown-folder lines
    and the accepted rows as the snapshot of ``run_date`` (default today).

    Returns the stored snapshot rows.
    """
    lines = _lines(spark, data_dir)
    root = job_folder(spark, "consolidate_statements")
    # every line is judged once; the report and the accepted rows both read the stored result
    judged = materialize(judge_lines(lines), "judged_statements")
    write_parquet(file_report_from_judged(judged), f"{root}/file_report", mode="overwrite")
    write_parquet(unknown_account_lines(lines), f"{root}/unknown_lines", mode="overwrite")
    return write_snapshot(accepted_from_judged(judged), f"{root}/snapshots",
                          run_date or dt.date.today()).select(*CLEAN_COLUMNS)


def statement_slash_dialect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return statement_slash_dialect(_lines(spark, data_dir))


def statement_dash_dialect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return statement_dash_dialect(_lines(spark, data_dir))


def statement_comma_dialect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return statement_comma_dialect(_lines(spark, data_dir))


def statement_rejecting_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return statement_rejecting_cells(_lines(spark, data_dir))


def statement_lost_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return statement_lost_values(_lines(spark, data_dir))


def statement_file_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return statement_file_report(_lines(spark, data_dir))


def unknown_account_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unknown_account_lines(_lines(spark, data_dir))


def overlapping_export_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return overlapping_export_lines(materialize(accepted_statements(_lines(spark, data_dir)), "statements"))


def statement_null_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return statement_null_audit(_lines(spark, data_dir))


def invalid_date_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return invalid_date_rows(_lines(spark, data_dir))


def lenient_date_column_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lenient_date_column(_lines(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating the cleaning rules independently.
# CLEAN_STATEMENTS_CTE defines the relation ``clean`` (accepted rows of all
# known banks) and ``judged`` (every known-bank line with its bad-cell flags).

_WS = ("[\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
       "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]")
_NUM = "'-?[0-9]+(\\.[0-9]+)?'"


def _strip_sql(col: str) -> str:
    return f"NULLIF(regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g'), '')"


def _yy_sql(text: str, pos: int, sep: str) -> str:
    yy = f"CAST(split_part({text}, '{sep}', {pos}) AS INTEGER)"
    return f"(CASE WHEN {yy} >= 69 THEN 1900 ELSE 2000 END + {yy})"


def _mkdate_sql(y: str, m: str, d: str) -> str:
    return f"TRY_CAST(printf('%04d-%02d-%02d', {y}, {m}, {d}) AS DATE)"


_SLASH_DATE = (f"CASE WHEN regexp_full_match(d, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}') THEN "
               + _mkdate_sql(_yy_sql("d", 3, "/"), "CAST(split_part(d, '/', 2) AS INTEGER)",
                             "CAST(split_part(d, '/', 1) AS INTEGER)") + " END")
_MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"
_NAME_DATE = (f"CASE WHEN regexp_full_match(d, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{2}}') "
              f"AND list_position({_MONTHS}, lower(split_part(d, '-', 2))) IS NOT NULL THEN "
              + _mkdate_sql(_yy_sql("d", 3, "-"),
                            f"list_position({_MONTHS}, lower(split_part(d, '-', 2)))",
                            "CAST(split_part(d, '-', 1) AS INTEGER)") + " END")


def _num_sql(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, {_NUM}) THEN CAST({x} AS DECIMAL(18,2)) END"


CLEAN_STATEMENTS_CTE = f"""
stripped AS (
  SELECT source_file, row_no, account,
         {_strip_sql('date')} AS d, {_strip_sql('description')} AS description,
         {_strip_sql('debit')} AS dr, {_strip_sql('credit')} AS cr, {_strip_sql('balance')} AS bal
  FROM statement_lines
  WHERE starts_with(account, 'KBX-') OR starts_with(account, 'RVL-') OR starts_with(account, 'TNB-')),
prepared AS (
  SELECT *,
    CASE WHEN starts_with(account, 'RVL-') THEN replace(dr, '-', '0')
         WHEN starts_with(account, 'TNB-') THEN NULLIF(replace(dr, ',', ''), '') ELSE dr END AS dr2,
    CASE WHEN starts_with(account, 'RVL-') THEN replace(cr, '-', '0')
         WHEN starts_with(account, 'TNB-') THEN NULLIF(replace(cr, ',', ''), '') ELSE cr END AS cr2,
    CASE WHEN starts_with(account, 'TNB-') THEN replace(bal, ',', '') ELSE bal END AS bal2,
    CASE WHEN starts_with(account, 'KBX-') THEN {_SLASH_DATE} ELSE {_NAME_DATE} END AS pd
  FROM stripped),
judged AS (
  SELECT source_file, row_no, account, pd AS date, description,
    CASE WHEN starts_with(account, 'RVL-') THEN {_num_sql('dr2')}
         ELSE COALESCE({_num_sql('dr2')}, 0) END AS debit,
    CASE WHEN starts_with(account, 'RVL-') THEN {_num_sql('cr2')}
         ELSE COALESCE({_num_sql('cr2')}, 0) END AS credit,
    {_num_sql('bal2')} AS balance,
    CASE WHEN pd IS NULL AND (d IS NOT NULL OR starts_with(account, 'TNB-')) THEN 1 ELSE 0 END AS bad_date,
    (CASE WHEN COALESCE(regexp_full_match(bal2, {_NUM}), false) THEN 0 ELSE 1 END)
    + CASE WHEN starts_with(account, 'RVL-') THEN
        (CASE WHEN COALESCE(regexp_full_match(dr2, {_NUM}), false) THEN 0 ELSE 1 END)
      + (CASE WHEN COALESCE(regexp_full_match(cr2, {_NUM}), false) THEN 0 ELSE 1 END) ELSE 0 END
      AS bad_amount,
    CASE WHEN starts_with(account, 'RVL-') THEN 0 ELSE
      (CASE WHEN dr2 IS NOT NULL AND dr2 <> '-' AND NOT regexp_full_match(dr2, {_NUM}) THEN 1 ELSE 0 END)
    + (CASE WHEN cr2 IS NOT NULL AND cr2 <> '-' AND NOT regexp_full_match(cr2, {_NUM}) THEN 1 ELSE 0 END)
    END AS zeroed,
    CASE WHEN starts_with(account, 'RVL-') THEN
      (CASE WHEN regexp_matches(dr, '^-[0-9]') THEN 1 ELSE 0 END)
    + (CASE WHEN regexp_matches(cr, '^-[0-9]') THEN 1 ELSE 0 END) ELSE 0 END AS sign_dropped
  FROM prepared),
bad_files AS (SELECT DISTINCT source_file FROM judged WHERE bad_date + bad_amount > 0),
clean AS (
  SELECT account, source_file, row_no, date, description, debit, credit, balance
  FROM judged WHERE source_file NOT IN (SELECT source_file FROM bad_files))
"""

CONSOLIDATE_STATEMENTS_SQL = f"WITH {CLEAN_STATEMENTS_CTE} SELECT * FROM clean"
STATEMENT_SLASH_DIALECT_SQL = f"WITH {CLEAN_STATEMENTS_CTE} SELECT * FROM clean WHERE starts_with(account, 'KBX-')"
STATEMENT_DASH_DIALECT_SQL = f"WITH {CLEAN_STATEMENTS_CTE} SELECT * FROM clean WHERE starts_with(account, 'RVL-')"
STATEMENT_COMMA_DIALECT_SQL = f"WITH {CLEAN_STATEMENTS_CTE} SELECT * FROM clean WHERE starts_with(account, 'TNB-')"

STATEMENT_FILE_REPORT_SQL = f"""WITH {CLEAN_STATEMENTS_CTE}
SELECT account, source_file, COUNT(*) AS lines, SUM(bad_date)::BIGINT AS bad_date_cells,
       SUM(bad_amount)::BIGINT AS bad_amount_cells, SUM(zeroed)::BIGINT AS zeroed_cells,
       SUM(sign_dropped)::BIGINT AS sign_dropped_cells, SUM(bad_date) + SUM(bad_amount) = 0 AS accepted
FROM judged GROUP BY account, source_file"""

STATEMENT_LOST_VALUES_SQL = f"""WITH {CLEAN_STATEMENTS_CTE}, cells AS (
  SELECT p.source_file, p.row_no, p.account, j.date IS NULL AS date_lost,
         j.zeroed > 0 OR (COALESCE(IF(starts_with(p.account, 'RVL-'), dr, dr2), '-') = '-'
                          AND COALESCE(IF(starts_with(p.account, 'RVL-'), cr, cr2), '-') = '-') AS amount_lost
  FROM prepared p JOIN judged j USING (source_file, row_no))
SELECT c.*, l.date AS date_text, l.debit AS debit_text, l.credit AS credit_text
FROM cells c JOIN statement_lines l USING (source_file, row_no)
WHERE (date_lost OR amount_lost) AND source_file NOT IN (SELECT source_file FROM bad_files)"""

UNKNOWN_ACCOUNT_LINES_SQL = """
SELECT source_file, row_no, account, date, description, debit, credit, balance, ref_no
FROM statement_lines
WHERE NOT (starts_with(account, 'KBX-') OR starts_with(account, 'RVL-') OR starts_with(account, 'TNB-'))"""

OVERLAPPING_EXPORT_LINES_SQL = f"""WITH {CLEAN_STATEMENTS_CTE}
SELECT account, date, description, debit, credit, balance,
       COUNT(DISTINCT source_file) AS files, COUNT(*) AS occurrences
FROM clean GROUP BY ALL HAVING COUNT(DISTINCT source_file) >= 2"""

STATEMENT_NULL_AUDIT_SQL = f"""
WITH c AS (SELECT
  COUNT(*) FILTER (WHERE {_strip_sql('date')} IS NULL) AS date,
  COUNT(*) FILTER (WHERE {_strip_sql('description')} IS NULL) AS description,
  COUNT(*) FILTER (WHERE {_strip_sql('debit')} IS NULL) AS debit,
  COUNT(*) FILTER (WHERE {_strip_sql('credit')} IS NULL) AS credit,
  COUNT(*) FILTER (WHERE {_strip_sql('balance')} IS NULL) AS balance,
  COUNT(*) FILTER (WHERE {_strip_sql('ref_no')} IS NULL) AS ref_no
  FROM statement_lines)
SELECT 'date' AS column_name, date AS missing_cells FROM c
UNION ALL SELECT 'description', description FROM c
UNION ALL SELECT 'debit', debit FROM c
UNION ALL SELECT 'credit', credit FROM c
UNION ALL SELECT 'balance', balance FROM c
UNION ALL SELECT 'ref_no', ref_no FROM c
UNION ALL SELECT 'total', date + description + debit + credit + balance + ref_no FROM c"""

INVALID_DATE_ROWS_SQL = f"""
SELECT source_file, row_no, account, date FROM statement_lines
WHERE starts_with(account, 'KBX-')
  AND NOT COALESCE(regexp_full_match({_strip_sql('date')}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{2}}'), false)"""

LENIENT_DATE_COLUMN_SQL = f"""
SELECT source_file, row_no, date, {_SLASH_DATE} AS parsed_date
FROM (SELECT source_file, row_no, account, date AS raw, {_strip_sql('date')} AS d, date FROM statement_lines)
WHERE starts_with(account, 'KBX-')"""
