"""Merged histories, own transfers, monthly income and standing payments."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from fintally.plans import statements as S
from tests.conftest import assert_same_rows

SCHEMA = ("account string, source_file string, row_no bigint, date date, description string, "
          "debit decimal(18,2), credit decimal(18,2), balance decimal(18,2)")


@pytest.mark.parametrize("job,sql", [
                                     (S.statement_lost_values_job, S.STATEMENT_LOST_VALUES_SQL)])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


def made_up_lines(rows: list[tuple]) -> list[tuple]:
    """Statement lines from (account, file, row, day, debit, credit); made up for the tests."""
    return [(account, file, row, day and dt.date(2024, 1, 1) + dt.timedelta(day - 1), None, Decimal(debit), Decimal(credit), None)
            for account, file, row, day, debit, credit in rows]


def slow_transfers(lines: list[tuple]) -> list[tuple]:
    """All possible pairs in order, each taken if both of its lines are free."""
    possible = sorted((abs((c[3] - d[3]).days), d[3], d[1], d[2], c[1], c[2], d[5]) for d in lines for c in lines
                      if d[3] and c[3] and d[5] > 0 and d[5] == c[6] and d[0] != c[0] and abs((c[3] - d[3]).days) <= 3)
    used, taken = set(), []
    for _, _, *pair, amount in possible:
        debit, credit = tuple(pair[:2]), tuple(pair[2:])
        if not used & {debit, credit}:
            used |= {debit, credit}
            taken.append((*debit, *credit, amount))
    return taken


def test_lost_values(spark):
    raw = [("KBX-1", "01/01/24", "1,200.50", None, True), ("KBX-1", "02/01/24", "12.00", " ", False), ("KBX-1", " ", "5", None, True),
           ("KBX-1", "02/01/24", "-", "", True), ("KBX-1", "02/01/24", "0", None, False), ("RVL-1", "05-Apr-24", "-", "-", True),
           ("RVL-1", "05-Apr-24", "-50", "-", False), ("TNB-1", "05-Apr-24", ",", "-", True), ("TNB-1", "05-Apr-24", "1,0", "", False)]
    lines = [(f"{a}.csv", i, a, date, None, debit, credit, "1", None) for i, (a, date, debit, credit, _) in enumerate(raw)]
    lines += [("KBX-bad.csv", i, "KBX-1", date, None, None, None, "1", None) for i, date in enumerate(["31/02/24", "01/01/24"])]
    table = spark.createDataFrame(lines, "source_file string, row_no bigint, account string, date string, description string, "
                                         "debit string, credit string, balance string, ref_no string")
    got = S.statement_lost_values(table).collect()
    assert sorted(r.row_no for r in got) == [i for i, row in enumerate(raw) if row[-1]]
    assert [r.row_no for r in got if r.date_lost] == [2] and all(r.amount_lost != r.date_lost for r in got)
