"""Small worked cases for trades, tax workbooks and bond workbooks (made-up rows)."""

from decimal import Decimal

from fintally.plans import bonds as BD
from fintally.plans import tax as TX
from fintally.plans import trades as T

GRID = "source_file string, sheet_no int, sheet string, row_no bigint, cells array<string>"


def _trades(spark, rows):
    return spark.createDataFrame(rows, "trade_id bigint, symbol string, d string, trade_type string, "
                                       "q string, p string").selectExpr(
        "trade_id", "trade_id as order_id", "symbol", "cast(null as string) as isin",
        "cast(d as date) as trade_date", "'NSE' as exchange", "'EQ' as segment", "'EQ' as series",
        "trade_type", "false as auction", "cast(q as decimal(18,6)) as quantity",
        "cast(p as decimal(18,6)) as price", "cast(null as timestamp) as order_execution_time",
        "'a.csv' as source_file")


def test_positions_and_buy_order(spark):
    df = _trades(spark, [(1, "AAA", "2024-01-02", "buy", "10", "100"), (2, "AAA", "2024-01-02", "buy", "5", "110"),
                         (3, "BBB", "2024-01-03", "sell", "3", "50"), (4, "AAA", "2024-01-05", "sell", "15", "120")])
    pivot = {r.symbol: tuple(float(x) for x in r[1:]) for r in T.position_pivot(T.with_trade_value(df)).collect()}
    assert pivot == {"AAA": (15, 15, 1550, 1800), "BBB": (0, 3, 0, 150)}
    assert [r.symbol for r in T.oversold_symbols(T.position_pivot(T.with_trade_value(df))).collect()] == ["BBB"]
    seq = {r.trade_id: r.buy_execution_order for r in T.buy_sequence(df).collect()}
    assert seq == {1: 1, 2: 2}
    run = {r.trade_id: (float(r.running_quantity), float(r.running_value)) for r in T.running_positions(df).collect()}
    assert run == {1: (10, 1000), 2: (15, 1550), 3: (-3, -150), 4: (0, -250)}


def _row(cells):
    # pad to the 14-column report width: column 0 and 13 are empty padding
    return [None, *cells, *[None] * (12 - len(cells)), None]


def test_tax_report(spark):
    header = ["Symbol", "ISIN", "Entry Date", "Exit Date", "Quantity", "Buy Value", "Sell Value", "Profit",
              "Period of Holding", "Fair Market Value", "Taxable Profit", "Turnover"]

    def lot(sym, q, b, s, p, days, turnover):
        return [sym, "IN0", "2020-01-01", "2021-01-01", q, b, s, p, days, "0", "0", turnover]

    # made-up report: title, header, four lots, a repeated header, the stop marker and a block below it
    exits = [["P&L report"], header, lot("AAA", "2", "200", "260", "60", "366", "0"),
             lot("AAA", "1", "100", "90", "-10", "500", "0"), header,
             lot("BBB", "1", "50", "55", "5", "365", "0"), lot("CCC", "4", "40", "44", "4", "400", "4"),
             ["Equity - Buyback"], lot("ZZZ", "9", "9", "9", "9", "999", "0")]
    eq_header = ["Symbol", "Quantity", "Buy Value", "Sell Value", "Realized P&L", "a", "b", "c", "d", "e", "f", "g"]
    equity = [["Intraday"], eq_header, ["CCC", "4", "40", "44", "4", *"abcdefg"],
              ["Short Term Trades"], eq_header,
              ["Long Term Trades"], eq_header, ["AAA", "3", "300", "350", "50", *"abcdefg"],
              ["ZZZ", "1", "1", "1", "0", *"abcdefg"]]
    rows = [("tax/r.xlsx", 0, "Exits", i, _row(c)) for i, c in enumerate(exits)]
    rows += [("tax/r.xlsx", 1, "Equity", i, _row(c)) for i, c in enumerate(equity)]
    rows += [("tax/bad.xlsx", 0, "Exits", 0, _row(header))]  # no stop marker: rejected
    grid = spark.createDataFrame(rows, GRID)
    lots = {(r.symbol, r.row_no): r.term for r in TX.tax_lots(grid).collect()}
    assert lots == {("AAA", 2): "long", ("AAA", 3): "long", ("BBB", 5): "short", ("CCC", 6): "intra"}
    gains = [(r.symbol, *(float(x) for x in r[2:])) for r in TX.long_term_gains(TX.tax_lots(grid)).collect()]
    assert gains == [("AAA", 3, 300, 350, 50)]
    total = {r.source_file: r.profit for r in TX.total_profit(grid, TX.long_term_gains(TX.tax_lots(grid))).collect()}
    assert total == {"tax/r.xlsx": Decimal("50.00")}
    rec = TX.gains_reconciliation(TX.tax_section_summary(grid), TX.long_term_gains(TX.tax_lots(grid))).collect()
    assert [(r.symbol, float(r.realized_pnl), float(r.profit)) for r in rec] == [("AAA", 50.0, 50.0)]
    sections = {r.section for r in TX.tax_section_summary(grid).collect()}
    assert sections == {"Intraday", "Long Term Trades"}


def test_bond_workbook(spark):
    sheets = {
        "Transactions": [["ISIN Code", "Number Of Units", "Invested Amount", "Date of Investment", "Account"],
                         ["B1", "10", "1000.00", "2024-01-01", "X"], ["B1", "5", "500.00", "2024-02-01", "Y"],
                         ["B9", "1", "100.00", "2024-03-01", "X"]],
        "Bonds": [["ISIN", "Bond Name", "Maturity Date"], ["B1", "One", "2030-01-01"], ["B2", "Two", "2031-01-01"]],
        "Repayment": [["Bond ID", "Dates", "Interest payment", "Principal Repaid"],
                      ["B1", "2024-06-01", "10", "100"], ["B1", "2024-07-01", "10", None], ["B9", "2024-08-01", "5", "0"]],
    }
    rows = [("bonds/w.xlsx", n, name, i, cells) for n, (name, table) in enumerate(sheets.items())
            for i, cells in enumerate(table)]
    grid = spark.createDataFrame(rows, GRID)
    purchases = BD.bond_purchases(grid).collect()
    assert len(purchases) == 3 and sum(r.isin is None for r in purchases) == 1
    totals = sorted((r.total_payment_received is None, r.total_payment_received or 0)
                    for r in BD.bond_repayments(grid).collect())
    assert totals == [(False, Decimal("5.00")), (False, Decimal("110.00")), (True, 0)]
    flows = BD.bond_cashflows(grid).collect()
    assert len(flows) == 4 and {r.isin for r in flows} == {"B1"}
