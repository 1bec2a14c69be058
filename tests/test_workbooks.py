"""Tax and bond workbook jobs against plain-Python readings of the same rules."""

import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from datetime import date

import pytest

from fintally.plans import bonds as BD
from fintally.plans import tax as TX

NUM = re.compile(r"-?[0-9]+(\.[0-9]+)?")
INT = re.compile(r"-?[0-9]+")
ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
MARKERS = ["Intraday", "Short Term Trades", "Long Term Trades"]


def num(s):
    if s is None or not NUM.fullmatch(s):
        return None
    return Decimal(s).quantize(Decimal("0.01"), ROUND_HALF_UP)


def integer(s):
    return int(s) if s is not None and INT.fullmatch(s) and abs(int(s)) < 2**31 else None


def iso(s):
    if s is None or not ISO.fullmatch(s):
        return None
    try:
        return date.fromisoformat(s)
    except ValueError:
        return None


def c(cells, k):
    return cells[k] if k < len(cells) else None


def sheets(spark, sf_dir):
    out = defaultdict(list)
    for r in spark.read.parquet(f"{sf_dir}/workbook_rows.parquet").collect():
        out[(r.source_file, r.sheet_no, r.sheet)].append((r.row_no, list(r.cells)))
    for v in out.values():
        v.sort(key=lambda x: x[0])
    return out


def table_rows(rows):
    """Drop incomplete rows, take the first as header, drop its copies."""
    kept = [(n, cells[1:13]) for n, cells in rows
            if len(cells) >= 13 and all(x is not None for x in cells[1:13])]
    if not kept:
        return None, []
    header = kept[0][1]
    return header, [(n, r) for n, r in kept if r != header]


def get(header, row, name):
    return row[header.index(name)] if name in header else None


def reference_lots(grid):
    lots = []
    for (f, no, _), rows in grid.items():
        if not f.startswith("tax/") or no != 0:
            continue
        stop = next((n for n, cells in rows if c(cells, 1) == "Equity - Buyback"), None)
        if stop is None:
            continue
        header, body = table_rows([(n, cells) for n, cells in rows if n < stop])
        for n, r in body:
            t, d = num(get(header, r, "Turnover")), integer(get(header, r, "Period of Holding"))
            term = "intra" if t is not None and t > 0 else ("long" if d is not None and d > 365 else "short")
            lots.append((f, n, get(header, r, "Symbol"), num(get(header, r, "Quantity")),
                         num(get(header, r, "Buy Value")), num(get(header, r, "Sell Value")),
                         num(get(header, r, "Profit")), d, t, term))
    return lots


def reference_sections(grid):
    out = []
    for (f, _, name), rows in grid.items():
        if not f.startswith("tax/") or name != "Equity":
            continue
        firsts = {}
        for n, cells in rows:
            if c(cells, 1) in MARKERS and c(cells, 1) not in firsts:
                firsts[c(cells, 1)] = n
        if len(firsts) < 3:
            continue
        bounds = sorted((n, m) for m, n in firsts.items())
        for i, (start, m) in enumerate(bounds):
            end = bounds[i + 1][0] if i + 1 < len(bounds) else float("inf")
            part = [(n, cells) for n, cells in rows if start < n < end and c(cells, 1) not in MARKERS]
            header, body = table_rows(part)
            for n, r in body:
                out.append((f, m, n, get(header, r, "Symbol"), num(get(header, r, "Quantity")),
                            num(get(header, r, "Buy Value")), num(get(header, r, "Sell Value")),
                            num(get(header, r, "Realized P&L"))))
    return out


def _v(v):
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, list):
        return tuple(v)
    return v


def norm(rows):
    return Counter(tuple(_v(v) for v in r) for r in rows)


@pytest.fixture(scope="module")
def grid(spark, sf_dir):
    return sheets(spark, sf_dir)


def test_tax_lots(spark, sf_dir, grid):
    assert norm(TX.tax_lots_job(spark, sf_dir).collect()) == norm(reference_lots(grid))


def test_long_term_gains_and_total(spark, sf_dir, grid):
    sums = defaultdict(lambda: [Decimal(0)] * 4)
    for lot in reference_lots(grid):
        if lot[9] == "long":
            s = sums[(lot[0], lot[2])]
            for i, v in enumerate(lot[3:7]):
                s[i] += v or 0
    want = [(f, sym, *v) for (f, sym), v in sums.items()]
    assert norm(TX.long_term_gains_job(spark, sf_dir).collect()) == norm(want)
    accepted = {f for (f, no, _), rows in grid.items() if f.startswith("tax/") and no == 0
                and any(c(cells, 1) == "Equity - Buyback" for _, cells in rows)}
    totals = {f: sum((v[3] for (ff, _), v in sums.items() if ff == f), Decimal(0)) for f in accepted}
    assert norm(TX.total_profit_job(spark, sf_dir).collect()) == norm(totals.items())


def test_tax_section_summary(spark, sf_dir, grid):
    assert norm(TX.tax_section_summary_job(spark, sf_dir).collect()) == norm(reference_sections(grid))


def test_split_and_cut(spark, sf_dir, grid):
    want_split, want_cut, want_slice = [], [], []
    for (f, no, name), rows in grid.items():
        want_slice += [(f, no, name, n, tuple(cells)) for n, cells in rows if n <= 5]
        if not f.startswith("tax/"):
            continue
        if no == 0:
            stop = next((n for n, cells in rows if c(cells, 1) == "Equity - Buyback"), None)
            if stop is not None:
                want_cut += [(f, no, name, n, tuple(cells)) for n, cells in rows if n < stop]
        if name == "Equity":
            current = None
            for n, cells in rows:
                if c(cells, 1) in MARKERS:
                    current = c(cells, 1)
                elif current is not None:
                    want_split.append((f, n, current, tuple(cells)))
    assert norm(TX.split_sections_job(spark, sf_dir).collect()) == norm(want_split)
    assert norm(TX.cut_at_marker_job(spark, sf_dir).collect()) == norm(want_cut)
    assert norm(TX.slice_rows_job(spark, sf_dir).collect()) == norm(want_slice)


def reference_bond_sheets(grid):
    tables = defaultdict(list)
    for (f, _, name), rows in grid.items():
        if not f.startswith("bonds/") or not rows:
            continue
        header = rows[0][1]
        for i, (n, cells) in enumerate(rows[1:]):
            rec = {h: (cells[k] if k < len(cells) else None) for k, h in enumerate(header) if h is not None}
            tables[name].append((f, i, rec))
    return tables


def test_bond_jobs(spark, sf_dir, grid):
    t = reference_bond_sheets(grid)
    purchases = [(f, i, r.get("ISIN Code"), integer(r.get("Number Of Units")), num(r.get("Invested Amount")),
                  iso(r.get("Date of Investment")), r.get("Account")) for f, i, r in t["Transactions"]]
    bonds = [(f, r.get("ISIN"), r.get("Bond Name"), iso(r.get("Maturity Date"))) for f, _, r in t["Bonds"]]
    repay = [(f, i, r.get("Bond ID"), iso(r.get("Dates")), num(r.get("Interest payment")),
              num(r.get("Principal Repaid"))) for f, i, r in t["Repayment"]]
    assert norm(BD.bond_workbook_load_job(spark, sf_dir).collect()) == norm(purchases)

    jp = []
    for p in purchases:
        m = [b for b in bonds if b[0] == p[0] and p[2] is not None and b[1] == p[2]]
        for b in m or [(None, None, None, None)]:
            jp.append((p[0], p[1], b[1], b[2], b[3], p[3], p[4], p[5], p[6]))
    assert norm(BD.bond_purchases_job(spark, sf_dir).collect()) == norm(jp)

    jr = []
    for r in repay:
        m = [b for b in bonds if b[0] == r[0] and r[2] is not None and b[1] == r[2]]
        total = r[4] + r[5] if r[4] is not None and r[5] is not None else None
        for b in m or [(None, None, None, None)]:
            jr.append((r[0], r[1], r[2], b[2], r[3], r[4], r[5], total))
    assert norm(BD.bond_repayments_job(spark, sf_dir).collect()) == norm(jr)

    cf = [(r[0], r[1], r[2], r[3], r[4], r[5], r[6], r[7], p[1], p[5], p[6], p[7], p[8])
          for r in jr for p in jp if p[0] == r[0] and p[2] is not None and p[2] == r[2]]
    got = BD.bond_cashflows_job(spark, sf_dir).collect()
    assert norm(got) == norm(cf)
    dates = [r.repayment_date for r in got]
    assert dates == sorted(dates, key=lambda d: (d is not None, d or date.min))

    def fy(d):
        if d is None:
            return None
        y = d.year if d.month >= 4 else d.year - 1
        return f"FY {y} - {y + 1}"
    inc = defaultdict(lambda: [None, None, 0])
    for r in repay:
        s = inc[(r[0], r[2], fy(r[3]))]
        for k, v in ((0, r[4]), (1, r[5])):
            if v is not None:
                s[k] = (s[k] or 0) + v
        s[2] += 1
    assert norm(BD.bond_income_by_year_job(spark, sf_dir).collect()) == norm(
        [(*k, *v) for k, v in inc.items()])

    hold = defaultdict(lambda: [None, None, 0, set(), None])
    for p in purchases:
        s = hold[(p[6], p[2])]
        if p[3] is not None:
            s[0] = (s[0] or 0) + p[3]
        if p[4] is not None:
            s[1] = (s[1] or 0) + p[4]
        s[2] += 1
        s[3].add(p[0])
        if p[5] is not None:
            s[4] = p[5] if s[4] is None else min(s[4], p[5])
    assert norm(BD.bond_holdings_by_account_job(spark, sf_dir).collect()) == norm(
        [(*k, v[0], v[1], v[2], len(v[3]), v[4]) for k, v in hold.items()])
