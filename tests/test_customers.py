"""Customer records that belong together, and the history of repeated imports."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from fintally.plans import customers as C
from fintally.sources.tables import read_table, run_folder


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def slow_identity(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    """Compare every record with every other one."""
    clean = {i: (" ".join(name.lower().split()), " ".join(address.lower().split())) for i, name, address in rows if name and address}
    master = {i: i for i, *_ in rows}
    for a, b in combinations(sorted(clean), 2):
        if master[a] != master[b] and all(abs(len(x) - len(y)) <= 2 and edits(x, y) <= 2 for x, y in zip(clean[a], clean[b])):
            low, high = sorted((master[a], master[b]))
            master = {i: low if m == high else m for i, m in master.items()}
    sizes = Counter(master.values())
    return {i: (m, sizes[m]) for i, m in master.items()}


def mistyped(draw: random.Random, text: str) -> str:
    """The text with up to three typing errors; made up for the test."""
    for _ in range(draw.randrange(4)):
        at = draw.randrange(len(text) + 1)
        text = text[:at] + draw.choice(["", "x", " ", "É"]) + text[at + draw.randrange(2):]
    return text


def test_identity_equals_all_pairs(spark):
    draw = random.Random(9)
    names = ["Oak Toys", "Oak Models Ltd.", "A", "", "Elm", "aaaaaaaaaaaaaaaaaaaaaaaa", "Norvex Miniatures, Inc.", "ab ab ab ab ab"]
    streets = ["5 Elm Road", "80 Jobelnal Street", "1", "", "81 Jobelnal Street", "---------------------"]
    rows = [(i, mistyped(draw, draw.choice(names)), mistyped(draw, draw.choice(streets))) for i in draw.sample(range(9999), 500)]
    rows += [(10_000, None, "5 Elm Road"), (10_001, "Oak Toys", None), (10_002, " OK \t TOYS", "5 elm roda ")]
    rows = [row for row in rows if row[1] != "" and row[2] != ""]
    got = C.customer_identity(spark.createDataFrame(rows, "record bigint, customerName string, addressLine1 string"))
    got = {r.record: (r.master_record, r.records) for r in got.collect()}
    want = slow_identity(rows)
    assert got == want and max(size for _, size in want.values()) > 9


def test_near_texts_share_one_of_few_keys(spark):
    draw = random.Random(4)
    names = ["Oak Toys", "Elm", "aaaaaaaaaaaa", "Norvex Miniatures, Inc.", "ab ab ab ab ab", "Volmerdin Quay Models"]
    rows = [(mistyped(draw, draw.choice(names)),) for _ in range(300)] + [("Norvex Miniatures, Inc.",)] * 3
    keys = {r.text: r["keys"] for r in C._shared_keys(spark.createDataFrame(rows, "name string"), "name").collect()}
    assert set(keys) == {name for name, in rows}
    near = [pair for pair in combinations(keys, 2) if edits(*pair) <= 2]
    assert len(near) > 100 and all(set(keys[a]) & set(keys[b]) for a, b in near)
    long = [len(found) for text, found in keys.items() if len(text) > 20]
    assert max(long) <= C.CHANGED + 1 and sum(long) < 0.8 * (C.CHANGED + 1) * len(long)


def test_repeated_records_keep_their_customer(spark):
    rows = [(1, "Oak Toys", "5 Elm Road"), (2, "OK TOYS", "5 Elm Roda"), (3, "Oak Toys", "81 Jobelnal Street"), (4, None, "5 Elm Road")]
    got = C.customer_identity(spark.createDataFrame(2 * rows, "record bigint, customerName string, addressLine1 string"))
    assert Counter(map(tuple, got.collect())) == Counter(2 * [(1, 1, 4), (2, 1, 4), (3, 3, 2), (4, 4, 2)])


def test_history_can_rebuild_every_import(spark, sf_dir):
    customers, number = read_table(spark, sf_dir, "customers"), F.col("customerNumber")
    imports = {dt.date(2025, 1, 1): customers.where(number % 5 != 0),
               dt.date(2025, 2, 1): customers.withColumn("creditLimit", F.when(number % 3 != 0, F.col("creditLimit"))),
               dt.date(2025, 3, 1): customers.limit(0), dt.date(2025, 4, 1): customers}
    root = run_folder(spark, "customer_history")
    for day, table in imports.items():
        C.update_history(table, root, day, "customerNumber")
    stored = Counter(C.read_history(spark, root).collect())
    for day in (dt.date(2025, 4, 1), dt.date(2025, 2, 1)):
        C.update_history(imports[day], root, day, "customerNumber")
        assert Counter(C.read_history(spark, root).collect()) == stored
    for day, table in imports.items():
        valid = C.read_history(spark, root).where((F.col("valid_from") <= F.lit(day))
                                                  & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day))))
        assert Counter(valid.drop("valid_from", "valid_to").collect()) == Counter(table.collect())
    series = C.read_history(spark, root).where(number == customers.where((number % 15 != 0) & (number % 3 == 0)).first()[0])
    assert series.count() == 3
