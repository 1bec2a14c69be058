"""Sales summaries against independent DuckDB SQL."""

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from fintally.plans import sales as S
from fintally.sources.tables import read_table
from tests.conftest import assert_same_rows, rows_of

CASES = [
    (S.rep_monthly_sales_job, S.REP_MONTHLY_SALES_SQL),
    (S.order_lines_job, S.ORDER_LINES_SQL),
    (S.order_customer_summary_job, S.ORDER_CUSTOMER_SUMMARY_SQL),
    (S.order_product_summary_job, S.ORDER_PRODUCT_SUMMARY_SQL),
    (S.product_monthly_sales_job, S.PRODUCT_MONTHLY_SALES_SQL),
    (S.customer_payment_rows_job, S.CUSTOMER_PAYMENT_ROWS_SQL),
    (S.customer_payment_totals_job, S.CUSTOMER_PAYMENT_TOTALS_SQL),
    (S.row_count_audit_job, S.ROW_COUNT_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


def test_distinct_customers_within_tolerance(spark, sf_dir, duck):
    exact = dict(((r[0], r[1]), r[2]) for r in duck.execute(S.MONTHLY_DISTINCT_CUSTOMERS_SQL).fetchall())
    got = {(r[0], r[1]): r[2] for r in S.monthly_distinct_customers_approx_job(spark, sf_dir).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert got[k] == v if v < 100 else abs(got[k] - v) <= 0.05 * v


def test_fixture_orders(spark):
    # small made-up shop: customer 1 has representative 7, customer 2 none
    h = spark.createDataFrame(
        [(10, "2024-01-15", 1), (11, "2024-02-01", 1), (12, "2024-01-20", 2), (13, "2024-03-01", 2)],
        "orderNumber bigint, d string, customerNumber bigint").selectExpr(
        "orderNumber", "cast(d as date) as orderDate", "cast(null as date) as shippedDate",
        "'Shipped' as status", "customerNumber")
    d = spark.createDataFrame(
        [(10, "P1", 2, "10"), (10, "P2", 1, "5"), (11, "P1", 3, "10"), (12, "P2", 4, "5")],
        "orderNumber bigint, productCode string, quantityOrdered int, p string").selectExpr(
        "orderNumber", "productCode", "quantityOrdered", "cast(p as decimal(10,2)) as priceEach")
    c = spark.createDataFrame([(1, "One", 7), (2, "Two", None)],
                              "customerNumber bigint, customerName string, salesRepEmployeeNumber bigint")
    e = spark.createDataFrame([(7, "Doe", "Jo", None)],
                              "employeeNumber bigint, lastName string, firstName string, reportsTo bigint")
    pay = spark.createDataFrame([(1, "20"), (1, "20"), (1, "15")], "customerNumber bigint, a string") \
        .selectExpr("customerNumber", "cast(a as decimal(12,2)) as amount")
    assert {r.order_number: float(r.order_amount) for r in
            S.order_customer_summary(h, d, c).collect()} == {10: 25.0, 11: 30.0, 12: 20.0}
    assert {(r.order_month, float(r.sales)) for r in S.rep_monthly_sales(h, d, c, e).collect()} == {
        (1, 25.0), (2, 30.0)}
    assert {(r.customer_number, float(r.order_amount), float(r.payment_amount))
            for r in S.customer_payment_rows(h, d, c, pay).collect()} == {(1, 110.0, 20.0), (1, 55.0, 15.0)}
    assert {(r.customer_number, float(r.order_amount), float(r.payment_amount))
            for r in S.customer_payment_totals(h, d, c, pay).collect()} == {(1, 55.0, 55.0), (2, 20.0, 0.0)}
    roll = {r.employee_number: (r.depth, r.team_size, float(r.team_sales))
            for r in S.manager_sales_rollup(h, d, c, e).collect()}
    assert roll == {7: (0, 0, 55.0)}
    assert rows_of(S.row_count_audit({"h": h, "d": d}))


def test_rollup_handles_loops(spark):
    # made-up chain: 1 heads 2, 2 heads 3; 4 and 5 report to each other, 6 under 5
    e = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 5), (5, 4), (6, 5)],
                              "employeeNumber bigint, reportsTo bigint") \
        .selectExpr("*", "'x' as lastName", "'y' as firstName")
    empty_h = spark.createDataFrame([], "orderNumber bigint, orderDate date, customerNumber bigint")
    empty_d = spark.createDataFrame([], "orderNumber bigint, quantityOrdered int, priceEach decimal(10,2)")
    empty_c = spark.createDataFrame([], "customerNumber bigint, salesRepEmployeeNumber bigint")
    got = {r.employee_number: (r.depth, r.team_size)
           for r in S.manager_sales_rollup(empty_h, empty_d, empty_c, e).collect()}
    assert got[1] == (0, 2) and got[2] == (1, 1) and got[3] == (2, 0)
    assert got[4][0] is None and got[5][0] is None and got[6][0] is None
    assert got[6][1] == 0


def test_trend_matches_least_squares(spark, sf_dir, duck):
    """Brute force: monthly sales per line from SQL, then ordinary least squares in Python."""
    monthly = duck.execute("""
        SELECT p.productLine, year(h.orderDate) AS y, month(h.orderDate) AS m,
               SUM(d.quantityOrdered * d.priceEach)::DOUBLE AS sales
        FROM order_headers h JOIN order_details d ON d.orderNumber = h.orderNumber
        JOIN products p ON p.productCode = d.productCode
        GROUP BY 1, 2, 3 HAVING SUM(d.quantityOrdered * d.priceEach) IS NOT NULL""").fetchall()
    points = {}
    for line, y, m, sales in monthly:
        points.setdefault(line, []).append((12 * (y - 2019) + m - 1, sales))
    lines = {r[0] for r in duck.execute("SELECT DISTINCT productLine FROM products").fetchall()}
    got = {r.product_line: r for r in S.product_line_sales_trend_job(spark, sf_dir).collect()}
    assert set(got) == lines
    for line in lines:
        pts = points.get(line, [])
        assert got[line].months == len(pts)
        if len({t for t, _ in pts}) < 2:
            assert got[line].slope is None
            continue
        n = len(pts)
        mt = sum(t for t, _ in pts) / n
        my = sum(v for _, v in pts) / n
        sxx = sum((t - mt) ** 2 for t, _ in pts)
        sxy = sum((t - mt) * (v - my) for t, v in pts)
        syy = sum((v - my) ** 2 for _, v in pts)
        slope = sxy / sxx
        assert got[line].slope == pytest.approx(slope, rel=1e-6)
        assert got[line].intercept == pytest.approx(my - slope * mt, rel=1e-6, abs=1e-6)
        if syy == 0:
            assert got[line].r2 is None
        else:
            assert got[line].r2 == pytest.approx(sxy * sxy / (sxx * syy), rel=1e-6)


def test_rollup_matches_chain_walk(spark, sf_dir, duck):
    """Brute force: walk every employee's reportsTo chain in Python."""
    emp = dict(duck.execute("SELECT employeeNumber, reportsTo FROM employees").fetchall())
    direct = dict(duck.execute("""
        SELECT c.salesRepEmployeeNumber, SUM(d.quantityOrdered * d.priceEach)
        FROM order_headers h JOIN order_details d ON d.orderNumber = h.orderNumber
        JOIN customers c ON c.customerNumber = h.customerNumber
        GROUP BY 1""").fetchall())
    ancestors = {}
    for e in emp:
        seen, cur, looped = [], emp[e], False
        while cur is not None and cur in emp:
            if cur in seen or cur == e:
                looped = True
                if cur not in seen:
                    seen.append(cur)
                break
            seen.append(cur)
            cur = emp[cur]
        ancestors[e] = (seen, looped)
    got = {r.employee_number: r for r in S.manager_sales_rollup_job(spark, sf_dir).collect()}
    assert set(got) == set(emp)
    for e, (anc, looped) in ancestors.items():
        team = [x for x in emp if x != e and e in ancestors[x][0]]
        assert got[e].team_size == len(team)
        want_sales = (direct.get(e) or 0) + sum(direct.get(x) or 0 for x in team)
        assert float(got[e].team_sales) == pytest.approx(float(want_sales))
        if not looped:
            assert got[e].depth == len(anc)


@pytest.mark.parametrize("job,sql", [(S.sales_missing_keys_job, S.SALES_MISSING_KEYS_SQL),
                                     (S.sales_totals_by_level_job, S.SALES_TOTALS_BY_LEVEL_SQL)])
def test_audits_and_totals_match_reference_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("per_mille", [1, 5])
def test_product_sets_equal_brute_force(spark, sf_dir, duck, per_mille):
    headers, details = read_table(spark, sf_dir, "order_headers"), read_table(spark, sf_dir, "order_details")
    orders = duck.execute("SELECT list(DISTINCT productCode) FROM order_details WHERE orderNumber IN "
                          "(SELECT orderNumber FROM order_headers) GROUP BY orderNumber").fetchall()
    counts = Counter(found for (items,) in orders for size in (1, 2, 3) for found in combinations(sorted(items), size))
    want = {",".join(items): n for items, n in counts.items() if len(items) > 1 and n >= 2 and 1000 * n >= per_mille * len(orders)}
    rows = S.products_bought_together(headers, details, per_mille).collect()
    assert {r.products: r.orders for r in rows if r.size <= 3} == want
    for r in rows:
        assert r.support == pytest.approx(r.orders / len(orders))
        if r.size == 2:
            a, b = r.products.split(",")
            assert r.lift == pytest.approx(r.orders * len(orders) / (counts[(a,)] * counts[(b,)]))


def test_products_bought_together_in_few_orders(spark):
    details = spark.createDataFrame([(i, c) for i, items in enumerate(["AB", "ABC", "A", "D"]) for c in items * 2], "orderNumber int, productCode string")
    headers = spark.range(4).select(F.col("id").alias("orderNumber"))
    (row,) = S.products_bought_together(headers, details).collect()
    assert (row.products, row["size"], row.orders, row.support, round(row.lift, 2)) == ("A,B", 2, 2, 0.5, 1.33)
    assert S.products_bought_together(headers.limit(0), details).count() == 0
