"""Jobs over several sources, annual returns, and results read straight from workbook files."""

import io
import zipfile
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from fintally.plans import bonds, sales, tax
from fintally.sources.workbooks import decode_workbooks, decode_workbook

from .conftest import assert_same_rows
from .test_workbooks import norm, reference_lots


@pytest.mark.parametrize("job, sql", [
    (sales.receivables_aging_job, sales.RECEIVABLES_AGING_SQL)])
def test_job_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def workbook(sheet: str, epoch: str = "") -> bytes:
    """A one-sheet workbook with a plain, a known date and an own date style."""
    file, office = io.BytesIO(), "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(file, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{office}"><workbookPr {epoch}/><sheets>'
                                      '<sheet name="A" sheetId="1" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                                 '<Relationship Id="r1" Target="worksheets/sheet7.xml"/></Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet {MAIN}><numFmts><numFmt numFmtId="170" formatCode="[Red]0&quot;days&quot;"/>'
                                    '<numFmt numFmtId="171" formatCode="dd\\-mmm\\-yyyy"/></numFmts><cellXfs><xf numFmtId="0"/>'
                                    '<xf numFmtId="14"/><xf numFmtId="171"/><xf numFmtId="170"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet7.xml", f"<worksheet {MAIN}><sheetData>{sheet}</sheetData></worksheet>")
    return file.getvalue()


def test_date_cells_are_told_by_their_style():
    cells = ('<row r="3"><c r="A3" s="1"><v>45383</v></c><c r="C3" s="2"><v>45383.5</v></c><c r="D3" s="3"><v>45383</v></c>'
             '<c r="E3"><v>1.5E3</v></c><c r="F3"><v>0.1</v></c><c r="G3" s="1"><v>1</v></c></row><row><c><v>7</v></c></row>')
    assert list(decode_workbook(workbook(cells))) == [
        (0, "A", 2, ["2024-04-01", None, "2024-04-01 12:00:00", "45383", "1500", "0.1", "1900-01-01"]), (0, "A", 3, ["7"])]
    (_, _, _, row), = decode_workbook(workbook('<row r="1"><c r="A1" s="1"><v>0</v></c></row>', 'date1904="1"'))
    assert row == ["1904-01-01"]


def test_tax_gains_from_workbook_files(spark, sf_dir):
    grid = defaultdict(list)
    for r in decode_workbooks(spark.read.parquet(f"{sf_dir}/workbook_files.parquet")).collect():
        grid[(r.source_file, r.sheet_no, r.sheet)].append((r.row_no, list(r.cells)))
    sums = defaultdict(lambda: [0, Decimal(0), Decimal(0), Decimal(0), Decimal(0)])
    for lot in reference_lots(grid):
        own = sums[(lot[0], lot[9], lot[2])]
        own[0] += 1
        for i, value in enumerate(lot[3:7], 1):
            own[i] += value or 0
    assert sums
    assert norm(tax.tax_workbook_gains_job(spark, sf_dir).collect()) == norm([(*k, *v) for k, v in sums.items()])


def test_bond_returns_from_workbook_files(spark, sf_dir):
    rows = bonds.bond_annual_returns_job(spark, sf_dir).collect()
    assert rows and all(r.first_purchase for r in rows)
    for r in rows:
        if r.received and r.annual_return is not None and r.last_repayment > r.first_purchase:
            assert (r.annual_return > 0) == (r.received > r.invested)


def slow_lots(con) -> tuple[dict, list]:
    """What is left of every buy, and each sell with the buys it used up, one trade at a time."""
    trades = con.execute("""SELECT DISTINCT ON (trade_id) trade_id, symbol, trade_type, trade_date, quantity, price, order_execution_time
                            FROM trades WHERE trade_date <= DATE '2025-03-31' ORDER BY trade_id, source_file""").fetchall()
    usable = [t for t in trades if t[2] in ("buy", "sell") and t[4] and t[4] > 0 and t[5] is not None]
    usable.sort(key=lambda t: (t[1], t[3], t[6] is None, t[6] or datetime.min, t[0]))
    lots, sells = defaultdict(list), []
    for number, symbol, side, day, quantity, price, _ in usable:
        if side == "buy":
            lots[symbol].append([number, day, quantity, price])
            continue
        used, wanted = [], quantity
        for lot in lots[symbol]:
            part = min(lot[2], wanted)
            if part:
                lot[2] -= part
                wanted -= part
                used.append((*lot[:2], part, lot[3]))
        sells.append((symbol, number, day, price, used))
    last = {t[1]: t[5] for t in usable}
    return lots, sells, last, usable
