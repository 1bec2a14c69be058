"""Sales summary tables of the model shop.

Inputs are the shop's tables as imported from its database (camelCase names):
``order_headers``, ``order_details``, ``customers``, ``payments``, ``products``,
``product_lines`` and ``employees``.

Plan shape. Order lines are by far the largest table, and one best-selling
product holds a large share of them. Every summary therefore aggregates the
lines first (partial aggregation happens map-side, so a hot key costs no more
than any other) and only then joins the much smaller per-order or
per-product totals to headers, customers, products and employees. Fixed
reference tables (products, product lines, employees) are small; adaptive
execution turns their joins into broadcasts after measuring them, and a
sort-merge join with skew splitting remains the fallback.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fintally.functions import full_name, strip_ws
from fintally.operators.ordering import running_aggregates
from fintally.sinks.files import (read_delimited, refresh_partitions, write_delimited,
                                  write_partitioned_parquet)
from fintally.sources.tables import materialize, read_table, run_folder

MONEY = "decimal(18,2)"
PARTITIONS = ["order_year", "order_month"]


def line_amount(details: DataFrame) -> DataFrame:
    """Add ``amount`` = quantityOrdered x priceEach (NULL if either is NULL)."""
    return details.withColumn(
        "amount", (F.col("quantityOrdered") * F.col("priceEach")).cast(MONEY))


def _order_totals(details: DataFrame) -> DataFrame:
    """Sum of line amounts per order; only orders that have lines appear."""
    return (line_amount(details)
            .groupBy("orderNumber")
            .agg(F.sum("amount").cast(MONEY).alias("order_amount")))


def _with_period(headers: DataFrame) -> DataFrame:
    return (headers
            .withColumn("order_year", F.year("orderDate"))
            .withColumn("order_month", F.month("orderDate")))


def order_lines(headers: DataFrame, details: DataFrame) -> DataFrame:
    """One row per order line of an existing order, with its date and customer."""
    h = _with_period(headers).select("orderNumber", "orderDate", "customerNumber",
                                     "order_year", "order_month")
    return (line_amount(details).join(h, "orderNumber")
            .select(F.col("orderNumber").alias("order_number"),
                    F.col("orderDate").alias("order_date"),
                    F.col("productCode").alias("product_code"),
                    F.col("quantityOrdered").alias("quantity_ordered"),
                    F.col("priceEach").alias("price_each"),
                    "amount",
                    F.col("customerNumber").alias("customer_number"),
                    "order_year", "order_month"))


def order_customer_summary(headers: DataFrame, details: DataFrame,
                           customers: DataFrame) -> DataFrame:
    """Total of each order that has lines and a known customer."""
    totals = _order_totals(details)
    cust = customers.select("customerNumber", F.col("customerName").alias("customer_name"))
    return (_with_period(headers).join(totals, "orderNumber").join(cust, "customerNumber")
            .select(F.col("orderNumber").alias("order_number"),
                    F.col("orderDate").alias("order_date"),
                    F.col("shippedDate").alias("shipped_date"),
                    F.col("customerNumber").alias("customer_number"),
                    "customer_name", "status", "order_amount", "order_year", "order_month"))


def order_product_summary(headers: DataFrame, details: DataFrame,
                          products: DataFrame) -> DataFrame:
    """Amount per order and product code, with the product's name and line."""
    per_product = (line_amount(details)
                   .groupBy("orderNumber", "productCode")
                   .agg(F.sum("amount").cast(MONEY).alias("order_amount")))
    prod = products.select("productCode", F.col("productName").alias("product_name"),
                           F.col("productLine").alias("product_line"))
    h = _with_period(headers).select("orderNumber", "orderDate", "order_year", "order_month")
    return (per_product.join(h, "orderNumber").join(prod, "productCode")
            .select(F.col("orderNumber").alias("order_number"),
                    F.col("orderDate").alias("order_date"),
                    F.col("productCode").alias("product_code"),
                    "product_name", "product_line", "order_amount", "order_year", "order_month"))


def rep_monthly_sales(headers: DataFrame, details: DataFrame, customers: DataFrame,
                      employees: DataFrame) -> DataFrame:
    """Monthly sales per sales representative (customers without one drop out)."""
    totals = _order_totals(details)
    h = _with_period(headers).select("orderNumber", "customerNumber", "order_year", "order_month")
    cust = customers.select("customerNumber", "salesRepEmployeeNumber")
    emp = employees.select(F.col("employeeNumber").alias("salesRepEmployeeNumber"),
                           full_name("lastName", "firstName").alias("sales_rep_name"))
    return (totals.join(h, "orderNumber").join(cust, "customerNumber")
            .join(emp, "salesRepEmployeeNumber")
            .groupBy("salesRepEmployeeNumber", "sales_rep_name", "order_year", "order_month")
            .agg(F.sum("order_amount").cast(MONEY).alias("sales"))
            .select(F.col("salesRepEmployeeNumber").alias("sales_rep_code"),
                    "sales_rep_name", "sales", "order_year", "order_month"))


def product_monthly_sales(headers: DataFrame, details: DataFrame,
                          products: DataFrame) -> DataFrame:
    """Monthly sales per product code with its name and line."""
    h = _with_period(headers).select("orderNumber", "order_year", "order_month")
    monthly = (line_amount(details).join(h, "orderNumber")
               .groupBy("productCode", "order_year", "order_month")
               .agg(F.sum("amount").cast(MONEY).alias("sales")))
    prod = products.select("productCode", F.col("productName").alias("product_name"),
                           F.col("productLine").alias("product_line"))
    return (monthly.join(prod, "productCode")
            .select(F.col("productCode").alias("product_code"), "product_name", "product_line",
                    "sales", "order_year", "order_month"))


def _customer_totals(headers: DataFrame, details: DataFrame, customers: DataFrame) -> DataFrame:
    """Ordered total per existing customer over all its orders with lines."""
    totals = _order_totals(details)
    h = headers.select("orderNumber", "customerNumber")
    cust = customers.select("customerNumber", F.col("customerName").alias("customer_name"))
    return (totals.join(h, "orderNumber")
            .groupBy("customerNumber")
            .agg(F.sum("order_amount").cast(MONEY).alias("order_amount"))
            .join(cust, "customerNumber"))


def customer_payment_rows(headers: DataFrame, details: DataFrame, customers: DataFrame,
                          payments: DataFrame) -> DataFrame:
    """The customer payment table in its row-per-payment-amount form.

    One row per customer and distinct payment amount, where the ordered total
    counts once per payment row of that amount (the shape a join of order
    lines to payments grouped by amount produces). Aggregating both sides
    before joining gives the same numbers without multiplying rows.
    """
    per_amount = (payments.groupBy("customerNumber", "amount")
                  .agg(F.count(F.lit(1)).alias("k")))
    return (_customer_totals(headers, details, customers).join(per_amount, "customerNumber")
            .select(F.col("customerNumber").alias("customer_number"), "customer_name",
                    (F.col("order_amount") * F.col("k")).cast(MONEY).alias("order_amount"),
                    F.col("amount").alias("payment_amount")))


def customer_payment_totals(headers: DataFrame, details: DataFrame, customers: DataFrame,
                            payments: DataFrame) -> DataFrame:
    """Total ordered and total paid per customer with qualifying orders."""
    paid = (payments.groupBy("customerNumber")
            .agg(F.sum("amount").cast(MONEY).alias("paid")))
    return (_customer_totals(headers, details, customers).join(paid, "customerNumber", "left")
            .select(F.col("customerNumber").alias("customer_number"), "customer_name",
                    "order_amount",
                    F.coalesce("paid", F.lit(0).cast(MONEY)).alias("payment_amount")))


def receivables_aging(headers: DataFrame, details: DataFrame, customers: DataFrame, payments: DataFrame,
                      as_of: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """What each customer still owes on ``as_of``, by the age of the unpaid orders.

    A customer's payments settle the orders from the oldest on, whatever they were meant for;
    ``credit`` is what is left of them. Cancelled orders and what is dated after ``as_of`` don't count.
    An order without a date is settled first and counts as the oldest.
    """
    day = F.lit(as_of).cast("date")

    def by_then(date: str):
        return F.coalesce(F.col(date) <= day, F.lit(True))

    orders = (order_customer_summary(headers, details, customers)
              .where(by_then("order_date") & F.coalesce(F.col("status") != "Cancelled", F.lit(True)))
              .select("customer_number", "order_date", "order_number",
                      F.coalesce("order_amount", F.lit(0)).cast(MONEY).alias("amount")))
    paid = (payments.where(by_then("paymentDate")).groupBy(F.col("customerNumber").alias("_payer"))
            .agg(F.sum("amount").alias("_paid")))
    billed = running_aggregates(orders, ["customer_number"], [F.col("order_date").asc_nulls_first(), F.col("order_number").asc()],
                                {"billed": ("sum", "amount", False)}, stage_input=True)
    paid_in = F.coalesce("_paid", F.lit(0))
    age = F.coalesce(F.datediff(day, "order_date"), F.lit(1 << 30))
    due = F.greatest(F.least(F.col("amount"), F.col("billed") - paid_in), F.lit(0))
    ages = {"due_30": age <= 30, "due_60": age.between(31, 60), "due_90": age.between(61, 90), "due_older": age > 90}
    return (billed.join(paid, F.col("customer_number") == F.col("_payer"), "left").groupBy("customer_number")
            .agg(*[F.coalesce(F.sum(F.when(old, due)), F.lit(0)).cast(MONEY).alias(name) for name, old in ages.items()],
                 F.greatest(F.max(paid_in) - F.sum("amount"), F.lit(0)).cast(MONEY).alias("credit")))


def monthly_distinct_customers_approx(headers: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Approximate distinct ordering customers per month.

    One HyperLogLog sketch per month, merged across tasks: exact for small
    months, and within about one percent for large ones.
    """
    return (_with_period(headers).groupBy("order_year", "order_month")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customerNumber", log2_buckets)).alias("customers")))


def product_line_sales_trend(headers: DataFrame, details: DataFrame,
                             products: DataFrame) -> DataFrame:
    """Least-squares straight line through monthly sales of each product line.

    t counts months from January 2019. Slope and intercept come from Spark's
    regression aggregates; r2 is NULL when sales do not vary.
    """
    h = _with_period(headers).select("orderNumber", "order_year", "order_month")
    per_code = (line_amount(details).join(h, "orderNumber")
                .groupBy("productCode", "order_year", "order_month")
                .agg(F.sum("amount").alias("sales")))
    lines = products.select("productCode", F.col("productLine").alias("product_line"))
    monthly = (per_code.join(lines, "productCode")
               .groupBy("product_line", "order_year", "order_month")
               .agg(F.sum("sales").alias("sales"))
               .where(F.col("sales").isNotNull())
               .select("product_line",
                       (F.lit(12) * (F.col("order_year") - 2019) + F.col("order_month") - 1)
                       .cast("double").alias("t"),
                       F.col("sales").cast("double").alias("y")))
    fit = (monthly.groupBy("product_line")
           .agg(F.count(F.lit(1)).alias("months"),
                F.regr_slope("y", "t").alias("slope"),
                F.regr_intercept("y", "t").alias("intercept"),
                F.when(F.var_pop("y") == 0, F.lit(None))
                 .otherwise(F.regr_r2("y", "t")).cast("double").alias("r2")))
    return (lines.select("product_line").distinct()
            .join(fit, "product_line", "left")
            .select("product_line",
                    F.coalesce("months", F.lit(0)).cast("bigint").alias("months"),
                    "slope", "intercept", "r2"))


def manager_sales_rollup(headers: DataFrame, details: DataFrame, customers: DataFrame,
                         employees: DataFrame) -> DataFrame:
    """Sales of every employee's whole team along the ``reportsTo`` chain.

    The ancestor relation is built by repeated joins until it stops growing;
    every round is a DataFrame join, and the relation can never exceed
    employees squared rows, so loops in the chain end the iteration too.
    Employees on a loop, or below one, get NULL depth.
    """
    emp = employees.select("employeeNumber", "reportsTo")
    known = emp.select(F.col("employeeNumber").alias("reportsTo"))
    edges = (emp.join(known, "reportsTo", "left_semi")
             .select(F.col("employeeNumber").alias("member"), F.col("reportsTo").alias("ancestor")))
    # each round extends the pairs found in the last one by a reportsTo step, until
    # nothing new is found; the written checkpoint keeps the plan short
    pairs = new = edges.distinct().checkpoint(eager=True)
    step_edges = edges.select(F.col("member").alias("mid"), F.col("ancestor").alias("next"))
    while not new.isEmpty():
        step = (new.join(step_edges, F.col("ancestor") == F.col("mid"))
                .select("member", F.col("next").alias("ancestor")).distinct())
        new = step.join(pairs, ["member", "ancestor"], "left_anti").checkpoint(eager=True)
        pairs = pairs.union(new)
    on_loop = pairs.where(F.col("member") == F.col("ancestor")).select(
        F.col("member").alias("loop_member")).distinct()
    # an employee is affected by a loop if it is on one or any ancestor is
    affected = (pairs.join(on_loop, pairs["ancestor"] == on_loop["loop_member"], "left_semi")
                .select("member").union(on_loop.select(F.col("loop_member").alias("member")))
                .distinct().withColumn("affected", F.lit(True)))
    ancestors = (pairs.where(F.col("member") != F.col("ancestor"))
                 .groupBy("member").agg(F.count(F.lit(1)).alias("n_ancestors")))

    totals = _order_totals(details)
    direct = (totals.join(headers.select("orderNumber", "customerNumber"), "orderNumber")
              .join(customers.select("customerNumber", "salesRepEmployeeNumber"), "customerNumber")
              .groupBy(F.col("salesRepEmployeeNumber").alias("employeeNumber"))
              .agg(F.sum("order_amount").cast(MONEY).alias("direct_sales")))
    people = (emp.select("employeeNumber").join(direct, "employeeNumber", "left")
              .withColumn("direct_sales", F.coalesce("direct_sales", F.lit(0).cast(MONEY))))
    team = (pairs.where(F.col("member") != F.col("ancestor"))
            .join(people.withColumnRenamed("employeeNumber", "member"), "member")
            .groupBy(F.col("ancestor").alias("employeeNumber"))
            .agg(F.count(F.lit(1)).alias("team_size"),
                 F.sum("direct_sales").alias("below_sales")))
    return (people
            .join(team, "employeeNumber", "left")
            .join(ancestors.withColumnRenamed("member", "employeeNumber"), "employeeNumber", "left")
            .join(affected.withColumnRenamed("member", "employeeNumber"), "employeeNumber", "left")
            .select(F.col("employeeNumber").alias("employee_number"),
                    F.when(F.col("affected"), F.lit(None))
                     .otherwise(F.coalesce("n_ancestors", F.lit(0))).cast("int").alias("depth"),
                    F.coalesce("team_size", F.lit(0)).cast("bigint").alias("team_size"),
                    "direct_sales",
                    (F.col("direct_sales") + F.coalesce("below_sales", F.lit(0)))
                    .cast(MONEY).alias("team_sales")))


def refresh_order_summary(spark: SparkSession, table_path: str, headers: DataFrame,
                          details: DataFrame, customers: DataFrame,
                          new_details: DataFrame) -> DataFrame:
    """Recompute only the year-month partitions touched by newly arrived lines.

    ``details`` holds every line known now (earlier ones and the new ones);
    the months of the orders in ``new_details`` are recomputed from it and
    written with dynamic partition overwrite, so other months keep their files.
    """
    months = (new_details.select("orderNumber").distinct()
              .join(_with_period(headers).select("orderNumber", "order_year", "order_month"),
                    "orderNumber")
              .select("order_year", "order_month").distinct())
    touched_orders = (_with_period(headers).join(months, ["order_year", "order_month"], "left_semi")
                      .select("orderNumber"))
    lines = details.join(touched_orders, "orderNumber", "left_semi")
    return refresh_partitions(order_customer_summary(headers, lines, customers), table_path, PARTITIONS)


#: Columns that refer to a key: table, column, and the table and column that should hold the key.
REFERENCES = [("order_details", "orderNumber", "order_headers", "orderNumber"),
              ("order_details", "productCode", "products", "productCode"),
              ("order_headers", "customerNumber", "customers", "customerNumber"),
              ("payments", "customerNumber", "customers", "customerNumber"),
              ("customers", "salesRepEmployeeNumber", "employees", "employeeNumber"),
              ("employees", "reportsTo", "employees", "employeeNumber"),
              ("products", "productLine", "product_lines", "productLine")]


def missing_keys(tables: dict[str, DataFrame], references: list[tuple[str, str, str, str]]) -> DataFrame:
    """Every key that a table refers to but that the target table lacks, with the number of rows it affects.

    Referring rows are counted per key first, so a key with very many rows reaches the join as one.
    """
    missing = []
    for table, column, target, target_column in references:
        used = (tables[table].where(F.col(column).isNotNull()).groupBy(F.col(column).cast("string").alias("missing_key"))
                .agg(F.count(F.lit(1)).alias("affected_rows")))
        held = tables[target].select(F.col(target_column).cast("string").alias("missing_key"))
        missing.append(used.join(held, "missing_key", "left_anti").select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "missing_key", "affected_rows"))
    return reduce(DataFrame.unionByName, missing)


#: A set of products is frequent if this share of all orders holds it, in thousandths, and at least two do.
FREQUENT_PER_MILLE = 5


def products_bought_together(headers: DataFrame, details: DataFrame, per_mille: int = FREQUENT_PER_MILLE) -> DataFrame:
    """Sets of two or more products that are often ordered together, with support and lift.

    Frequent sets grow from frequent items in trees that Spark deals out by item, so no order's pairs are listed. An order is
    the set of its different products, which the product table bounds.
    """
    baskets = materialize(details.where(F.col("productCode").isNotNull())
                          .join(headers.select("orderNumber"), "orderNumber", "left_semi")
                          .groupBy("orderNumber").agg(F.collect_set("productCode").alias("items")), "baskets")
    total = baskets.count()
    enough = max(2, -(-total * per_mille // 1000))
    # a little below the limit, which the exact filter then applies
    found = FPGrowth(itemsCol="items", minSupport=min(1.0, (enough - 0.5) / max(1, total))).fit(baskets).freqItemsets
    sets = materialize(found.where(F.col("freq") >= enough).select(F.sort_array("items").alias("items"), "freq"), "frequent_sets")
    share = F.col("freq") / F.lit(float(max(1, total)))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), share.alias("_share"))
    return (sets.where(F.size("items") > 1).select("items", "freq", F.explode("items").alias("item")).join(single, "item")
            .groupBy("items", "freq").agg(F.product("_share").alias("_chance"))
            .select(F.array_join("items", ",").alias("products"), F.size("items").alias("size"), F.col("freq").alias("orders"),
                    share.alias("support"), (share / F.col("_chance")).alias("lift")))


def sales_totals_by_level(headers: DataFrame, details: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales per representative, product line and month with the subtotals of every combination, in one pass.

    ``per_rep``, ``per_line`` and ``per_month`` tell which of the three a row is broken down by; the others are NULL. Sales of customers
    without a representative and of products without a line count under NULL. Lines are summed before any join, and the
    subtotals are built from one row per representative, line and month.
    """
    sold = (line_amount(details).groupBy("orderNumber", "productCode").agg(F.sum("amount").cast(MONEY).alias("amount"))
            .join(headers.select("orderNumber", "customerNumber", F.trunc("orderDate", "month").alias("order_month")), "orderNumber")
            .join(customers.select("customerNumber", F.col("salesRepEmployeeNumber").alias("sales_rep_code")), "customerNumber", "left")
            .join(products.select("productCode", strip_ws("productLine").alias("product_line")), "productCode", "left"))
    keys = ["sales_rep_code", "product_line", "order_month"]
    lowest = sold.groupBy(*keys).agg(F.sum("amount").cast(MONEY).alias("amount"))
    return (lowest.cube(*keys).agg(*[(F.grouping(key) == 0).alias(name) for key, name in zip(keys, ("per_rep", "per_line", "per_month"))],
                                   F.sum("amount").cast(MONEY).alias("sales")))


def row_count_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its row count, repeated rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables: read, compute, publish, return stored rows

SALES_TABLES = ["order_headers", "order_details", "customers", "payments",
                "products", "product_lines", "employees"]


def _load(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def order_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the order-line table partitioned by order year and month."""
    h, d = _load(spark, data_dir, "order_headers", "order_details")
    return write_partitioned_parquet(order_lines(h, d), run_folder(spark, "order_lines"), PARTITIONS)


def order_customer_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the per-order summary partitioned by order year and month."""
    h, d, c = _load(spark, data_dir, "order_headers", "order_details", "customers")
    return write_partitioned_parquet(order_customer_summary(h, d, c),
                                     run_folder(spark, "order_customer_summary"), PARTITIONS)


def order_product_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the per-order-and-product summary partitioned by year and month."""
    h, d, p = _load(spark, data_dir, "order_headers", "order_details", "products")
    return write_partitioned_parquet(order_product_summary(h, d, p),
                                     run_folder(spark, "order_product_summary"), PARTITIONS)


def rep_monthly_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store monthly sales per representative partitioned by year and month."""
    h, d, c, e = _load(spark, data_dir, "order_headers", "order_details", "customers", "employees")
    return write_partitioned_parquet(rep_monthly_sales(h, d, c, e),
                                     run_folder(spark, "rep_monthly_sales"), PARTITIONS)


PRODUCT_MONTHLY_SALES_SCHEMA = ("product_code string, product_name string, product_line string, "
                                "sales decimal(18,2), order_year int, order_month int")


def product_monthly_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly product sales and store them as a partitioned comma-delimited table."""
    h, d, p = _load(spark, data_dir, "order_headers", "order_details", "products")
    path = run_folder(spark, "product_monthly_sales")
    write_delimited(product_monthly_sales(h, d, p), path, PARTITIONS)
    return read_delimited(spark, path, PRODUCT_MONTHLY_SALES_SCHEMA).select(
        "product_code", "product_name", "product_line", "sales", "order_year", "order_month")


CUSTOMER_PAYMENT_SCHEMA = ("customer_number bigint, customer_name string, "
                           "order_amount decimal(18,2), payment_amount decimal(12,2)")


def customer_payment_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the customer payment table, one row per customer and payment amount."""
    h, d, c, p = _load(spark, data_dir, "order_headers", "order_details", "customers", "payments")
    path = run_folder(spark, "customer_payment_rows")
    write_delimited(customer_payment_rows(h, d, c, p), path)
    return read_delimited(spark, path, CUSTOMER_PAYMENT_SCHEMA)


def customer_payment_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store total ordered and total paid per customer."""
    h, d, c, p = _load(spark, data_dir, "order_headers", "order_details", "customers", "payments")
    path = run_folder(spark, "customer_payment_totals")
    write_delimited(customer_payment_totals(h, d, c, p), path)
    return read_delimited(spark, path, CUSTOMER_PAYMENT_SCHEMA.replace("decimal(12,2)", "decimal(18,2)"))


def receivables_aging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return receivables_aging(*_load(spark, data_dir, "order_headers", "order_details", "customers", "payments"))


def manager_sales_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    h, d, c, e = _load(spark, data_dir, "order_headers", "order_details", "customers", "employees")
    return manager_sales_rollup(h, d, c, e)


def product_line_sales_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    h, d, p = _load(spark, data_dir, "order_headers", "order_details", "products")
    return product_line_sales_trend(h, d, p)


def monthly_distinct_customers_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    (h,) = _load(spark, data_dir, "order_headers")
    return monthly_distinct_customers_approx(h)


def sales_missing_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_keys(dict(zip(SALES_TABLES, _load(spark, data_dir, *SALES_TABLES))), REFERENCES)


def products_bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return products_bought_together(*_load(spark, data_dir, "order_headers", "order_details"))


def sales_totals_by_level_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_totals_by_level(*_load(spark, data_dir, "order_headers", "order_details", "customers", "products"))


def row_count_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_count_audit({n: read_table(spark, data_dir, n) for n in SALES_TABLES})


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating independently what each summary returns; the tests compare with it.

REP_MONTHLY_SALES_SQL = """
SELECT e.employeeNumber AS sales_rep_code,
       e.lastName || ' ' || e.firstName AS sales_rep_name,
       CAST(SUM(d.quantityOrdered * d.priceEach) AS DECIMAL(18,2)) AS sales,
       CAST(year(h.orderDate) AS INTEGER) AS order_year,
       CAST(month(h.orderDate) AS INTEGER) AS order_month
FROM order_headers h
JOIN order_details d ON d.orderNumber = h.orderNumber
JOIN customers c ON c.customerNumber = h.customerNumber
JOIN employees e ON e.employeeNumber = c.salesRepEmployeeNumber
GROUP BY 1, 2, 4, 5
"""

ORDER_LINES_SQL = """
SELECT h.orderNumber AS order_number, h.orderDate AS order_date, d.productCode AS product_code,
       d.quantityOrdered AS quantity_ordered, d.priceEach AS price_each,
       CAST(d.quantityOrdered * d.priceEach AS DECIMAL(18,2)) AS amount,
       h.customerNumber AS customer_number,
       CAST(year(h.orderDate) AS INTEGER) AS order_year, CAST(month(h.orderDate) AS INTEGER) AS order_month
FROM order_headers h JOIN order_details d ON d.orderNumber = h.orderNumber
"""

ORDER_CUSTOMER_SUMMARY_SQL = """
SELECT h.orderNumber AS order_number, h.orderDate AS order_date, h.shippedDate AS shipped_date,
       h.customerNumber AS customer_number, c.customerName AS customer_name, h.status,
       CAST(SUM(d.quantityOrdered * d.priceEach) AS DECIMAL(18,2)) AS order_amount,
       CAST(year(h.orderDate) AS INTEGER) AS order_year, CAST(month(h.orderDate) AS INTEGER) AS order_month
FROM order_headers h
JOIN order_details d ON d.orderNumber = h.orderNumber
JOIN customers c ON c.customerNumber = h.customerNumber
GROUP BY ALL
"""

ORDER_PRODUCT_SUMMARY_SQL = """
SELECT h.orderNumber AS order_number, h.orderDate AS order_date, d.productCode AS product_code,
       p.productName AS product_name, p.productLine AS product_line,
       CAST(SUM(d.quantityOrdered * d.priceEach) AS DECIMAL(18,2)) AS order_amount,
       CAST(year(h.orderDate) AS INTEGER) AS order_year, CAST(month(h.orderDate) AS INTEGER) AS order_month
FROM order_headers h
JOIN order_details d ON d.orderNumber = h.orderNumber
JOIN products p ON p.productCode = d.productCode
GROUP BY ALL
"""

PRODUCT_MONTHLY_SALES_SQL = """
SELECT d.productCode AS product_code, p.productName AS product_name, p.productLine AS product_line,
       CAST(SUM(d.quantityOrdered * d.priceEach) AS DECIMAL(18,2)) AS sales,
       CAST(year(h.orderDate) AS INTEGER) AS order_year, CAST(month(h.orderDate) AS INTEGER) AS order_month
FROM order_headers h
JOIN order_details d ON d.orderNumber = h.orderNumber
JOIN products p ON p.productCode = d.productCode
GROUP BY ALL
"""

CUSTOMER_PAYMENT_ROWS_SQL = """
WITH t AS (
  SELECT c.customerNumber, c.customerName, SUM(d.quantityOrdered * d.priceEach) AS total
  FROM order_headers h
  JOIN order_details d ON d.orderNumber = h.orderNumber
  JOIN customers c ON c.customerNumber = h.customerNumber
  GROUP BY 1, 2)
SELECT t.customerNumber AS customer_number, t.customerName AS customer_name,
       CAST(t.total * COUNT(*) AS DECIMAL(18,2)) AS order_amount,
       p.amount AS payment_amount
FROM t JOIN payments p ON p.customerNumber = t.customerNumber
GROUP BY t.customerNumber, t.customerName, t.total, p.amount
"""

CUSTOMER_PAYMENT_TOTALS_SQL = """
WITH t AS (
  SELECT c.customerNumber, c.customerName, SUM(d.quantityOrdered * d.priceEach) AS total
  FROM order_headers h
  JOIN order_details d ON d.orderNumber = h.orderNumber
  JOIN customers c ON c.customerNumber = h.customerNumber
  GROUP BY 1, 2),
paid AS (SELECT customerNumber, SUM(amount) AS paid FROM payments GROUP BY 1)
SELECT t.customerNumber AS customer_number, t.customerName AS customer_name,
       CAST(t.total AS DECIMAL(18,2)) AS order_amount,
       CAST(COALESCE(paid.paid, 0) AS DECIMAL(18,2)) AS payment_amount
FROM t LEFT JOIN paid ON paid.customerNumber = t.customerNumber
"""

ROW_COUNT_AUDIT_SQL = """
SELECT 'order_headers' AS table_name, COUNT(*) AS row_count FROM order_headers
UNION ALL SELECT 'order_details', COUNT(*) FROM order_details
UNION ALL SELECT 'customers', COUNT(*) FROM customers
UNION ALL SELECT 'payments', COUNT(*) FROM payments
UNION ALL SELECT 'products', COUNT(*) FROM products
UNION ALL SELECT 'product_lines', COUNT(*) FROM product_lines
UNION ALL SELECT 'employees', COUNT(*) FROM employees
"""

MONTHLY_DISTINCT_CUSTOMERS_SQL = """
SELECT CAST(year(orderDate) AS INTEGER) AS order_year, CAST(month(orderDate) AS INTEGER) AS order_month,
       COUNT(DISTINCT customerNumber) AS customers
FROM order_headers GROUP BY 1, 2
"""

RECEIVABLES_AGING_SQL = """
WITH o AS (
  SELECT h.customerNumber AS c, h.orderDate AS d, h.orderNumber AS n, COALESCE(SUM(quantityOrdered * priceEach), 0) AS amount
  FROM order_headers h JOIN order_details USING (orderNumber) JOIN customers USING (customerNumber)
  WHERE h.orderDate <= DATE '2025-12-31' AND h.status <> 'Cancelled' GROUP BY 1, 2, 3),
p AS (SELECT customerNumber AS c, SUM(amount) AS paid FROM payments WHERE paymentDate <= DATE '2025-12-31' GROUP BY 1),
r AS (
  SELECT c, DATE '2025-12-31' - d AS age, amount, COALESCE(paid, 0) AS paid,
         GREATEST(0, LEAST(amount, SUM(amount) OVER (PARTITION BY c ORDER BY d, n) - COALESCE(paid, 0))) AS due
  FROM o LEFT JOIN p USING (c))
SELECT c AS customer_number, COALESCE(SUM(due) FILTER (WHERE age <= 30), 0), COALESCE(SUM(due) FILTER (WHERE age BETWEEN 31 AND 60), 0),
       COALESCE(SUM(due) FILTER (WHERE age BETWEEN 61 AND 90), 0), COALESCE(SUM(due) FILTER (WHERE age > 90), 0),
       GREATEST(0, MAX(paid) - SUM(amount)) FROM r GROUP BY 1"""

SALES_MISSING_KEYS_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, CAST({column} AS VARCHAR) AS missing_key, COUNT(*) AS affected_rows
FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {target}) GROUP BY {column}"""
                                            for table, column, target, key in REFERENCES)

SALES_TOTALS_BY_LEVEL_SQL = """
SELECT c.salesRepEmployeeNumber AS sales_rep_code, trim(p.productLine) AS product_line,
       CAST(date_trunc('month', h.orderDate) AS DATE) AS order_month, GROUPING(c.salesRepEmployeeNumber) = 0 AS per_rep,
       GROUPING(trim(p.productLine)) = 0 AS per_line, GROUPING(CAST(date_trunc('month', h.orderDate) AS DATE)) = 0 AS per_month,
       CAST(SUM(d.quantityOrdered * d.priceEach) AS DECIMAL(18,2)) AS sales
FROM order_details d JOIN order_headers h USING (orderNumber) LEFT JOIN customers c USING (customerNumber)
LEFT JOIN products p USING (productCode) GROUP BY CUBE (1, 2, 3)"""
