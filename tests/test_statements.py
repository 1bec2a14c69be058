"""Statement cleaning and balance histories against independent DuckDB SQL."""

import pytest
from pyspark.sql import functions as F

from fintally.plans import balances as B
from fintally.plans import statements as S
from tests.conftest import assert_same_rows

CASES = [
    (S.statement_slash_dialect_job, S.STATEMENT_SLASH_DIALECT_SQL),
    (S.statement_dash_dialect_job, S.STATEMENT_DASH_DIALECT_SQL),
    (S.statement_comma_dialect_job, S.STATEMENT_COMMA_DIALECT_SQL),
    (S.statement_file_report_job, S.STATEMENT_FILE_REPORT_SQL),
    (S.unknown_account_lines_job, S.UNKNOWN_ACCOUNT_LINES_SQL),
    (S.overlapping_export_lines_job, S.OVERLAPPING_EXPORT_LINES_SQL),
    (S.statement_null_audit_job, S.STATEMENT_NULL_AUDIT_SQL),
    (S.invalid_date_rows_job, S.INVALID_DATE_ROWS_SQL),
    (S.lenient_date_column_job, S.LENIENT_DATE_COLUMN_SQL),
    (S.consolidate_statements_job, S.CONSOLIDATE_STATEMENTS_SQL),
    (B.calendar_dimension_job, B.CALENDAR_DIMENSION_SQL),
    (B.calendar_new_dates_job, B.CALENDAR_NEW_DATES_SQL),
    (B.calendar_densify_job, B.CALENDAR_DENSIFY_SQL),
    (B.balance_forward_fill_job, B.BALANCE_FORWARD_FILL_SQL),
    (B.daily_ledger_job, B.DAILY_LEDGER_SQL),
    (B.daily_balance_job, B.DAILY_BALANCE_SQL),
    (B.latest_balances_job, B.LATEST_BALANCES_SQL),
    (B.earliest_statement_date_job, B.EARLIEST_STATEMENT_DATE_SQL),
    (B.statement_row_numbers_job, B.STATEMENT_ROW_NUMBERS_SQL),
    (B.monthly_cash_flow_job, B.MONTHLY_CASH_FLOW_SQL),
    (B.fiscal_year_cash_flow_job, B.FISCAL_YEAR_CASH_FLOW_SQL),
    (B.balance_continuity_breaks_job, B.BALANCE_CONTINUITY_BREAKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


# Made-up statement lines, one file per case, with the cleaned values expected
# (None means the whole file is rejected).
CELL_CASES = [
    ("KBX-1", "30/03/24", "", "1000.00", "1000.00", ("2024-03-30", 0, 1000, 1000)),
    ("KBX-1", "1/4/95", "400", "", "-20", ("1995-04-01", 400, 0, -20)),
    ("KBX-1", "02/04/24", "1,200.50", "", "600", ("2024-04-02", 0, 0, 600)),
    ("KBX-1", "31/02/24", "1", "", "1", None),
    ("KBX-1", " \t", "1", "", "1", (None, 1, 0, 1)),
    ("KBX-1", "01/01/24", "abc", "", "1,200.50", None),
    ("RVL-1", "05-Apr-24", "-", "250", "250", ("2024-04-05", 0, 250, 250)),
    ("RVL-1", "6-APR-24", "-50", "-", "200", ("2024-04-06", 50, 0, 200)),
    ("RVL-1", "07-Apr-24", "", "5", "205", None),
    ("RVL-1", "07-Apr-24", "1,200.50", "5", "205", None),
    ("TNB-1", "05-Apr-24", "", "1,23,456.50", "1,23,456.50", ("2024-04-05", 0, 123456.5, 123456.5)),
    ("TNB-1", "06-Apr-24", "10", "", "", None),
    ("TNB-1", "", "10", "", "10", None),
    ("TNB-1", "07-apr-24", "abc", "-50", "-5", ("2024-04-07", 0, -50, -5)),
]


def test_dialect_cell_rules(spark):
    rows = [(f"s/{a}/{i}.csv", 1, a, d, "x", dr, cr, bal, None)
            for i, (a, d, dr, cr, bal, _) in enumerate(CELL_CASES)]
    df = spark.createDataFrame(rows, "source_file string, row_no bigint, account string, date string, "
                                     "description string, debit string, credit string, balance string, "
                                     "ref_no string")
    got = {r.source_file: (None if r.date is None else r.date.isoformat(), float(r.debit), float(r.credit),
                           float(r.balance)) for r in S.accepted_statements(df).collect()}
    for i, (a, *_, want) in enumerate(CELL_CASES):
        key = f"s/{a}/{i}.csv"
        if want is None:
            assert key not in got, key
        else:
            assert got[key] == (want[0], float(want[1]), float(want[2]), float(want[3])), key
    report = {r.source_file: r for r in S.statement_file_report(df).collect()}
    assert report["s/KBX-1/2.csv"].zeroed_cells == 1
    assert report["s/RVL-1/7.csv"].sign_dropped_cells == 1
    assert report["s/TNB-1/12.csv"].bad_date_cells == 1


def test_lenient_and_shape_dates(spark):
    cases = [("14/07/23", "2023-07-14", True), ("1/2/23", "2023-02-01", False), ("31/12/68", "2068-12-31", True),
             ("01/01/69", "1969-01-01", True), ("99/99/99", None, True), ("14/07/2023", None, False),
             (None, None, False)]
    df = spark.createDataFrame([(f"f{i}", i, "KBX-1", c[0]) for i, c in enumerate(cases)],
                               "source_file string, row_no bigint, account string, date string")
    parsed = {r.row_no: (None if r.parsed_date is None else r.parsed_date.isoformat())
              for r in S.lenient_date_column(df).collect()}
    invalid = {r.row_no for r in S.invalid_date_rows(df).collect()}
    for i, (_, want, shape_ok) in enumerate(cases):
        assert parsed[i] == want
        assert (i not in invalid) == shape_ok


def test_rejecting_cells_match_the_file_report(spark, sf_dir):
    cells = (S.statement_rejecting_cells_job(spark, sf_dir).groupBy("source_file")
             .agg(F.count_if(F.col("column_name") == 'date').alias("dates"), F.count_if(F.col("column_name") != 'date').alias("amounts")))
    listed = {tuple(r) for r in cells.collect()}
    report = S.statement_file_report_job(spark, sf_dir).where("NOT accepted")
    assert listed == {tuple(r) for r in report.select("source_file", "bad_date_cells", "bad_amount_cells").collect()}
    assert listed


def test_only_repeated_lines_are_grouped_by_their_content(spark):
    # made-up lines: one content in two files, one twice in a file, one without a date in three files
    lines = [("A", "a", 1, "x", 5), ("A", "b", 1, "x", 5), ("A", "a", 1, "y", 5), ("A", "a", 1, "y", 5), ("B", "a", 1, "x", 5),
             *[("A", file, None, "z", None) for file in "abcc"]]
    table = spark.createDataFrame(lines, "account string, source_file string, day int, description string, debit int").selectExpr(
        "account", "source_file", "date_from_unix_date(day) AS date", "description", "debit", "debit AS credit", "debit AS balance")
    got = S.overlapping_export_lines(table)
    assert sorted((r.description, r.files, r.occurrences) for r in got.collect()) == [("x", 2, 2), ("z", 3, 4)]
    assert "LeftSemi" in got._jdf.queryExecution().optimizedPlan().toString()
