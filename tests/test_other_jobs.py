"""Charge points and brand pairs against DuckDB SQL and rank checks."""

import math
from collections import defaultdict

import pytest

from fintally.plans import chargepoints as C
from fintally.plans import pairs as P
from tests.conftest import assert_same_rows, duck_for, data_root

CASES = [
    (C.chargepoint_stats_job, C.CHARGEPOINT_STATS_SQL),
    (C.chargepoint_daily_usage_job, C.CHARGEPOINT_DAILY_USAGE_SQL),
    (P.mirrored_pair_dedup_job, P.MIRRORED_PAIR_DEDUP_SQL),
    (P.typed_table_load_job, P.TYPED_TABLE_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, folder):
    path = f"{data_root()}/{folder}"
    assert_same_rows(job(spark, path), duck_for(path), sql)


def test_stats_rounding_fixture(spark):
    # made-up sessions: C1 has 1.0, 2.0, 2.0, NULL; C2 has 0.125; C3 only NULL
    df = spark.createDataFrame([("C1", 1.0), ("C1", 2.0), ("C1", 2.0), ("C1", None), ("C2", 0.125),
                                ("C3", None)], "CPID string, PluginDuration double")
    got = {r[0]: (r[1], r[2]) for r in C.chargepoint_stats(df).collect()}
    assert got == {"C1": (1.67, 2.0), "C2": (0.13, 0.13), "C3": (None, None)}


def test_pair_fixture(spark):
    # made-up pairs: an agreeing mirror, a disagreeing mirror, an unpaired row and a NULL brand
    rows = [("ash", "elm", 2018, 4, 7, 4, 7), ("elm", "ash", 2018, 4, 7, 4, 7),
            ("fir", "oak", 2019, 1, 2, 3, 4), ("oak", "fir", 2019, 1, 2, 1, 2),
            ("yew", "box", 2020, 5, 5, 5, 5), (None, "box", 2020, 5, 5, 5, 5)]
    df = spark.createDataFrame(rows, ",".join(f"{c} {t}" for c, t in zip(
        P.PAIR_COLUMNS, ["string", "string", "int", "int", "int", "int", "int"])))
    kept = {tuple(r) for r in P.mirrored_pair_dedup(df).collect()}
    assert ("elm", "ash", 2018, 4, 7, 4, 7) not in kept and len(kept) == 5


def test_typed_load_rejects_long_values(spark):
    # made-up brand name longer than the declared 20 characters
    df = spark.createDataFrame([("x" * 21, "b", 2020, 1, 1, 1, 1)], ",".join(
        f"{c} {t}" for c, t in zip(P.PAIR_COLUMNS, ["string", "string", "int", "int", "int", "int", "int"])))
    import tempfile
    with pytest.raises(Exception):
        P.load_typed_table(spark, "brands_too_long", P.BRANDS_DDL, df, tempfile.mkdtemp() + "/t").collect()


def test_duration_quantiles(spark, sf_dir):
    values = defaultdict(list)
    for r in spark.read.parquet(f"{sf_dir}/charge_sessions.parquet").where("PluginDuration is not null").collect():
        values[r.CPID].append(r.PluginDuration)
    got = {r.cpid: r for r in C.chargepoint_duration_quantiles_job(spark, sf_dir).collect()}
    assert got.keys() == values.keys()
    for k, vs in values.items():
        n = len(vs)
        assert got[k].n == n
        for q, v in ((0.5, got[k].median_duration), (0.9, got[k].p90_duration)):
            r = math.ceil(q * n)
            assert v in vs
            assert sum(x <= v for x in vs) >= r - 0.01 * n
            assert sum(x < v for x in vs) <= r + 0.01 * n
