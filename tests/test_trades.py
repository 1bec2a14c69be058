"""Trade-book jobs against DuckDB SQL, a brute-force FIFO and rank checks."""

import math
from collections import Counter, defaultdict, deque
from decimal import Decimal

import pytest

from fintally.plans import trades as T
from tests.conftest import assert_same_rows

CASES = [
    (T.consolidate_trades_job, T.CONSOLIDATE_TRADES_SQL),
    (T.distinct_trades_job, T.DISTINCT_TRADES_SQL),
    (T.daily_trade_totals_job, T.DAILY_TRADE_TOTALS_SQL),
    (T.position_pivot_job, T.POSITION_PIVOT_SQL),
    (T.oversold_symbols_job, T.OVERSOLD_SYMBOLS_SQL),
    (T.fiscal_year_trade_summary_job, T.FISCAL_YEAR_TRADE_SUMMARY_SQL),
    (T.buy_sequence_job, T.BUY_SEQUENCE_SQL),
    (T.running_positions_job, T.RUNNING_POSITIONS_SQL),
    (T.first_trade_day_job, T.FIRST_TRADE_DAY_SQL),
    (T.first_trades_job, T.FIRST_TRADES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


def brute_force_fifo(rows):
    """Replay trades one by one with a queue of open buys per symbol."""
    out = Counter()
    by_symbol = defaultdict(list)
    for r in rows:
        by_symbol[r["symbol"]].append(r)
    for sym, ts in by_symbol.items():
        ts.sort(key=lambda r: (r["trade_date"], r["order_execution_time"] is None,
                               r["order_execution_time"] or 0, r["trade_id"]))
        queue = deque()
        for r in ts:
            if r["trade_type"] == "buy":
                queue.append([r["trade_id"], r["quantity"], r["price"]])
                continue
            left = r["quantity"]
            while left > 0 and queue:
                buy = queue[0]
                take = min(left, buy[1])
                out[(sym, r["trade_id"], buy[0], take.normalize(), buy[2].normalize(),
                     r["price"].normalize(), (take * (r["price"] - buy[2])).normalize())] += 1
                buy[1] -= take
                left -= take
                if buy[1] == 0:
                    queue.popleft()
            if left > 0:
                out[(sym, r["trade_id"], None, left.normalize(), None, r["price"].normalize(), None)] += 1
    return out


def test_fifo_matches_brute_force(spark, sf_dir):
    trades = T.distinct_trades(spark.read.parquet(f"{sf_dir}/trades.parquet"))
    rows = [r.asDict() for r in trades.where("trade_type in ('buy','sell') and quantity is not null "
                                             "and price is not null").collect()]
    want = brute_force_fifo(rows)
    got = Counter(tuple(v.normalize() if isinstance(v, Decimal) else v for v in r)
                  for r in T.fifo_lot_matching_job(spark, sf_dir).collect())
    assert got == want


def test_fifo_small_case(spark):
    # made-up trades: a sell before any buy stays unmatched, later buys do not cover it
    rows = [(1, "AAA", "2024-01-01", "sell", "5", "100"), (2, "AAA", "2024-01-02", "buy", "10", "100"),
            (3, "AAA", "2024-01-03", "buy", "5", "110"), (4, "AAA", "2024-01-04", "sell", "12", "120")]
    df = spark.createDataFrame(rows, "trade_id bigint, symbol string, d string, trade_type string, "
                                     "q string, p string").selectExpr(
        "trade_id", "trade_id as order_id", "symbol", "cast(null as string) as isin",
        "cast(d as date) as trade_date", "'NSE' as exchange", "'EQ' as segment", "'EQ' as series",
        "trade_type", "false as auction", "cast(q as decimal(18,6)) as quantity",
        "cast(p as decimal(18,6)) as price", "cast(null as timestamp) as order_execution_time",
        "'a.csv' as source_file")
    got = {(r.sell_trade_id, r.buy_trade_id): float(r.matched_quantity)
           for r in T.fifo_lot_matching(df).collect()}
    assert got == {(1, None): 5.0, (4, 2): 10.0, (4, 3): 2.0}


def test_distinct_trades_with_some_columns(spark, sf_dir):
    trades = spark.read.parquet(f"{sf_dir}/trades.parquet")
    some = T.distinct_trades(trades, ["trade_id", "symbol", "price"])
    assert Counter(some.collect()) == Counter(T.distinct_trades(trades).select("trade_id", "symbol", "price").collect())


def test_price_quantiles_within_rank_bounds(spark, sf_dir):
    prices = defaultdict(list)
    for r in spark.read.parquet(f"{sf_dir}/trades.parquet").where("price is not null").collect():
        prices[r.symbol].append(r.price)
    got = {r.symbol: r for r in T.trade_price_quantiles_job(spark, sf_dir).collect()}
    assert got.keys() == prices.keys()
    for sym, values in prices.items():
        n = len(values)
        assert got[sym].n == n
        for q, v in ((0.5, got[sym].median_price), (0.95, got[sym].p95_price)):
            r = math.ceil(q * n)
            assert v in values
            assert sum(x <= v for x in values) >= r - 0.01 * n
            assert sum(x < v for x in values) <= r + 0.01 * n
