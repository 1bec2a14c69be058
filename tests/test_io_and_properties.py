"""Readers, writers, streams and plan properties on small made-up inputs."""

import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from fintally.operators.ordering import running_aggregates, sequence_number
from fintally.plans import balances, sales, statements, trades
from fintally.functions import decimal_numeral
from fintally.sinks.files import (read_delimited, read_snapshot, refresh_partitions, write_delimited,
                                  write_parquet, write_partitioned_parquet, write_snapshot, written_rows)
from fintally.sources.csv_files import read_csv_by_header
from fintally.sources.workbooks import read_workbooks
from fintally.streaming import incremental
from tests.conftest import rows_of


def test_csv_by_header_handles_order_extras_and_missing(spark):
    root = tempfile.mkdtemp()
    # made-up statement exports: two layouts, an extra column, a missing one,
    # a quoted comma and a quoted line break
    os.makedirs(f"{root}/stm/ACC-1")
    os.makedirs(f"{root}/stm/ACC-2")
    os.makedirs(f"{root}/stm/backup")
    with open(f"{root}/stm/ACC-1/a.csv", "w") as f:
        f.write('Date,Description,Debit,Credit,Balance\n01/04/24,"Rent, April",10,,90\n02/04/24,x,,5,95\n')
    with open(f"{root}/stm/ACC-2/b.csv", "w") as f:
        f.write('Balance,Branch,Date,Credit,Description\n7,HQ,03/04/24,7,"two\nlines"\n')
    with open(f"{root}/stm/backup/c.csv", "w") as f:
        f.write("Date,Description,Debit,Credit,Balance\n09/09/99,old,1,1,1\n")
    got = read_csv_by_header(spark, f"{root}/stm", ["Date", "Description", "Debit", "Credit", "Balance"],
                             exclude_folders=("backup",), relative_to=root)
    rows = {(r.source_file, r.row_no): r for r in got.collect()}
    assert set(rows) == {("stm/ACC-1/a.csv", 1), ("stm/ACC-1/a.csv", 2), ("stm/ACC-2/b.csv", 1)}
    assert rows[("stm/ACC-1/a.csv", 1)].Description == "Rent, April"
    b = rows[("stm/ACC-2/b.csv", 1)]
    assert (b.account, b.Balance, b.Credit, b.Debit, b.Description) == ("ACC-2", "7", "7", None, "two\nlines")
    assert b.missing_columns == ["Debit"]


def _tiny_xlsx(path):
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/'
                   'officeDocument/2006/relationships"><sheets><sheet name="Lots" sheetId="1" r:id="rId1"/>'
                   '</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/'
                   'package/2006/relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml" '
                   'Type="worksheet"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}><si><t>Symbol</t></si><si><t>AAA</t></si></sst>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="inlineStr"><is><t>Qty</t></is></c></row>'
                   '<row r="3"><c r="A3" t="s"><v>1</v></c><c r="C3"><v>2.5</v></c>'
                   '<c r="D3" t="b"><v>1</v></c></row></sheetData></worksheet>')


def test_workbook_decoding(spark):
    root = tempfile.mkdtemp()
    os.makedirs(f"{root}/tax")
    _tiny_xlsx(f"{root}/tax/one.xlsx")
    got = sorted((r.source_file, r.sheet_no, r.sheet, r.row_no, r.cells) for r in read_workbooks(spark, root).collect())
    assert got == [("tax/one.xlsx", 0, "Lots", 0, ["Symbol", None, "Qty"]),
                   ("tax/one.xlsx", 0, "Lots", 2, ["AAA", None, "2.5", "TRUE"])]


def test_snapshot_rerun_replaces_only_its_date(spark):
    root = tempfile.mkdtemp() + "/snap"
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,), (3,)], "x int")
    write_snapshot(a, root, "2024-01-01")
    write_snapshot(a, root, "2024-01-02")
    write_snapshot(b, root, "2024-01-02")
    assert sorted(r.x for r in read_snapshot(spark, root, "2024-01-01").collect()) == [1]
    assert sorted(r.x for r in read_snapshot(spark, root).collect()) == [2, 3]


def test_parquet_sink_refuses_existing_path(spark):
    path = tempfile.mkdtemp() + "/out"
    write_parquet(spark.range(3), path)
    with pytest.raises(Exception):
        write_parquet(spark.range(3), path)


def test_partition_refresh_leaves_other_partitions(spark):
    path = tempfile.mkdtemp() + "/t"
    first = spark.createDataFrame([(1, 2024, 1, "a"), (2, 2024, 2, "b")], "k int, order_year int, order_month int, v string")
    refresh_partitions(first, path, ["order_year", "order_month"])
    untouched = sorted(os.listdir(f"{path}/order_year=2024/order_month=1"))
    refresh_partitions(spark.createDataFrame([(3, 2024, 2, "c")], first.schema), path, ["order_year", "order_month"])
    assert sorted(os.listdir(f"{path}/order_year=2024/order_month=1")) == untouched
    assert sorted((r.k, r.v) for r in spark.read.parquet(path).collect()) == [(1, "a"), (3, "c")]


def test_stream_restart_counts_each_row_once(spark):
    root = tempfile.mkdtemp()
    # made-up sessions arriving in two waves; the second run restarts from the checkpoint
    schema = "CPID string, PluginDuration double"
    wave1 = spark.createDataFrame([("C1", 1.0), ("C1", 2.0), ("C2", None)], schema)
    wave2 = spark.createDataFrame([("C1", 2.0), ("C2", 0.125), ("C3", None)], schema)
    for wave in (wave1, wave2):
        wave.repartition(2).write.mode("append").parquet(f"{root}/landing")
        incremental.stream_chargepoint_stats(spark, f"{root}/landing", wave1.schema, f"{root}/out",
                                             f"{root}/ckpt")
    # running again with nothing new changes nothing
    incremental.stream_chargepoint_stats(spark, f"{root}/landing", wave1.schema, f"{root}/out", f"{root}/ckpt")
    want = {"C1": (1.67, 2.0), "C2": (0.13, 0.13), "C3": (None, None)}
    got = {r[0]: (r[1], r[2]) for r in incremental.read_chargepoint_stats(spark, f"{root}/out").collect()}
    assert got == want
    # compacting the upsert log keeps the result, and later batches still apply
    incremental.compact_upserts(spark, f"{root}/out", ["chargepoint_id"])
    got = {r[0]: (r[1], r[2]) for r in incremental.read_chargepoint_stats(spark, f"{root}/out").collect()}
    assert got == want
    spark.createDataFrame([("C3", 4.0)], schema).write.mode("append").parquet(f"{root}/landing")
    incremental.stream_chargepoint_stats(spark, f"{root}/landing", wave1.schema, f"{root}/out", f"{root}/ckpt")
    got = {r[0]: (r[1], r[2]) for r in incremental.read_chargepoint_stats(spark, f"{root}/out").collect()}
    assert got == {**want, "C3": (4.0, 4.0)}


def test_numbering_independent_of_slices(spark):
    df = spark.range(0, 500).select((F.col("id") % 7).alias("g"), (F.col("id") * 13 % 101).alias("o"), "id")
    order = [F.col("o").asc(), F.col("id").asc()]
    a = rows_of(sequence_number(df, order, ["g"], "rn", pieces=3))
    b = rows_of(sequence_number(df, order, ["g"], "rn", pieces=11))
    assert a == b
    run = rows_of(running_aggregates(df, ["g"], order, {"s": ("sum", "id", False), "m": ("min", "o", True)},
                                     pieces=5))
    plain = spark.createDataFrame(list(run.elements()), "g long, o long, id long, s long, m long")
    from pyspark.sql.window import Window
    w = Window.partitionBy("g").orderBy("o", "id")
    want = df.select("*", F.sum("id").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
                     F.min("o").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("m"))
    assert rows_of(plain) == rows_of(want)


def test_ledger_fixture(spark):
    # made-up account: calendar from 2024-03-29, cut-off 2024-04-03
    rows = [("A", "s.csv", 1, "2024-03-30", "0", "1000", "1000"),
            ("A", "s.csv", 2, "2024-04-01", "400", "0", "600"),
            ("A", "s.csv", 3, "2024-04-01", "50", "0", "550"),
            ("B", "t.csv", 1, "2024-03-29", "0", "5", "5")]
    df = spark.createDataFrame(rows, "account string, source_file string, row_no bigint, d string, "
                                     "dr string, cr string, bal string").selectExpr(
        "account", "source_file", "row_no", "cast(d as date) as date", "'x' as description",
        "cast(dr as decimal(18,2)) as debit", "cast(cr as decimal(18,2)) as credit",
        "cast(bal as decimal(18,2)) as balance")
    import datetime as dt
    led = sorted((r.date.isoformat(), float(r.debit), float(r.balance))
                 for r in balances.daily_ledger(df, as_of=dt.date(2024, 4, 3)).where("account = 'A'").collect())
    assert led == [("2024-03-29", 0.0, 0.0), ("2024-03-30", 0.0, 1000.0), ("2024-03-31", 0.0, 1000.0),
                   ("2024-04-01", 50.0, 550.0), ("2024-04-01", 400.0, 600.0), ("2024-04-02", 0.0, 550.0)]


def test_plans_stay_in_the_jvm(spark, sf_dir):
    """No Python UDFs or cartesian products in the batch plans."""
    for df in (statements.consolidate_statements_job(spark, sf_dir), balances.daily_ledger_job(spark, sf_dir),
               trades.fifo_lot_matching_job(spark, sf_dir), sales.rep_monthly_sales_job(spark, sf_dir)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_consolidate_statement_folders(spark):
    import datetime as dt
    root = tempfile.mkdtemp()
    # made-up exports: a good slash-dialect file, a dash-dialect file with its
    # columns reordered, a file without a Balance column and a backup copy
    for d in ("KBX-1", "RVL-2", "KBX-3", "backup"):
        os.makedirs(f"{root}/statements/{d}")
    with open(f"{root}/statements/KBX-1/a.csv", "w") as f:
        f.write("Date,Description,Debit,Credit,Balance,Ref No\n30/03/24,Salary,,1000.00,1000.00,R1\n"
                "1/4/95,Rent,400,,-20,\n")
    with open(f"{root}/statements/RVL-2/b.csv", "w") as f:
        f.write("Balance,Date,Credit,Debit,Description\n250,05-Apr-24,250,-,Pay\n200,6-APR-24,-,-50,Fee\n")
    with open(f"{root}/statements/KBX-3/c.csv", "w") as f:
        f.write("Date,Description,Debit,Credit\n01/01/24,x,1,\n")
    with open(f"{root}/statements/backup/d.csv", "w") as f:
        f.write("Date,Description,Debit,Credit,Balance\n01/01/24,x,1,,1\n")
    out = f"{root}/out"
    got = statements.consolidate_statement_folders(spark, f"{root}/statements", out, dt.date(2024, 5, 1),
                                                   relative_to=root)
    rows = sorted((r.source_file, r.row_no, str(r.date), float(r.debit), float(r.credit), float(r.balance))
                  for r in got.collect())
    assert rows == [("statements/KBX-1/a.csv", 1, "2024-03-30", 0.0, 1000.0, 1000.0),
                    ("statements/KBX-1/a.csv", 2, "1995-04-01", 400.0, 0.0, -20.0),
                    ("statements/RVL-2/b.csv", 1, "2024-04-05", 0.0, 250.0, 250.0),
                    ("statements/RVL-2/b.csv", 2, "2024-04-06", 50.0, 0.0, 200.0)]
    report = {r.source_file: (r.accepted, r.missing_columns) for r in spark.read.parquet(f"{out}/file_report").collect()}
    assert report["statements/KBX-3/c.csv"] == (False, ["Balance", "Ref No"])
    assert report["statements/RVL-2/b.csv"] == (True, ["Ref No"])


def test_statement_ingest_survives_failure_mid_batch(spark, sf_dir, monkeypatch):
    lines = spark.read.parquet(f"{sf_dir}/statement_lines.parquet")
    root = tempfile.mkdtemp()
    lines.repartition(4, "source_file").write.parquet(f"{root}/landing")
    real_write = incremental.write_batch
    calls = {"n": 0}

    def failing_write(batch, batch_id, path):
        real_write(batch, batch_id, path)
        calls["n"] += 1
        if calls["n"] == 3:  # after the statements of the second batch, before its report
            raise RuntimeError("simulated executor loss")

    monkeypatch.setattr(incremental, "write_batch", failing_write)
    with pytest.raises(Exception):
        incremental.ingest_statement_files(spark, f"{root}/landing", lines.schema, f"{root}/out",
                                           f"{root}/ckpt", files_per_batch=1)
    monkeypatch.setattr(incremental, "write_batch", real_write)
    incremental.ingest_statement_files(spark, f"{root}/landing", lines.schema, f"{root}/out",
                                       f"{root}/ckpt", files_per_batch=1)
    got = rows_of(incremental.read_ingested_statements(spark, f"{root}/out"))
    assert got == rows_of(statements.accepted_statements(lines))
    report = spark.read.parquet(f"{root}/out/file_report")
    assert report.count() == report.select("source_file").distinct().count()


def test_min_of_running_sum_across_slices(spark):
    from pyspark.sql.window import Window
    df = spark.range(0, 400).select((F.col("id") % 3).alias("g"), "id",
                                    (F.when(F.col("id") % 5 < 2, -F.col("id")).otherwise(F.col("id") % 7))
                                    .alias("v"), (F.col("id") % 4 == 1).alias("m"))
    order = [F.col("id").asc()]
    got = running_aggregates(df, ["g"], order, {"lo": ("min_of_sum", ("v", "m"), False),
                                                "lo_before": ("min_of_sum", ("v", "m"), True)}, pieces=7)
    w = Window.partitionBy("g").orderBy("id")
    s = F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0))
    ref = df.withColumn("s", s)
    want = ref.select("g", "id", "v", "m",
                      F.min(F.when(F.col("m"), F.col("s"))).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("lo"),
                      F.min(F.when(F.col("m"), F.col("s"))).over(w.rowsBetween(Window.unboundedPreceding, -1))
                      .alias("lo_before"))
    assert rows_of(got) == rows_of(want)


def test_running_values_are_read_without_another_shuffle(spark):
    from pyspark.sql.window import Window
    df = spark.range(0, 600).select(F.when(F.col("id") % 4 > 0, F.greatest(F.lit(0), F.col("id") % 90 - 60)).alias("g"), "id",
                                    F.when(F.col("id") % 3 > 0, F.col("id") % 11).cast("decimal(18,2)").alias("v"))
    got = running_aggregates(df, ["g"], [F.col("id").asc()], {"total": ("sum", "v", False), "before": ("last", "v", True)}, pieces=6)
    assert "Exchange hashpartitioning" not in got._jdf.queryExecution().toString()
    w = Window.partitionBy("g").orderBy("id")
    assert rows_of(got) == rows_of(df.select(
        "*", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("total"),
        F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("before")))
    assert running_aggregates(df.limit(0), ["g"], [F.col("id").asc()], {"total": ("sum", "v", False)}).count() == 0


def test_delimited_text_keeps_line_breaks(spark, tmp_path):
    """Texts are made up to hold every character that could end a cell or a row."""
    texts = ["a\r\nb", "a\rb", "a\nb", 'q"u,o', " blank ", "", None, "\\N x"]
    path = str(tmp_path / "texts")
    write_delimited(spark.createDataFrame(list(enumerate(texts)), "i int, t string"), path)
    assert {(r.i, r.t) for r in read_delimited(spark, path, "i int, t string").collect()} == set(enumerate(texts))
    assert written_rows(spark, path) == len(texts)


def test_empty_rerun_empties_only_its_own_date(spark, tmp_path):
    rows = spark.createDataFrame([(1,), (2,)], "v int")
    root = str(tmp_path / "snapshots")
    assert write_snapshot(rows.limit(0), root, "2024-01-01").count() == 0
    write_snapshot(rows, root, "2024-01-01")
    write_snapshot(rows, root, "2024-01-02")
    assert write_snapshot(rows.limit(0), root, "2024-01-02").count() == 0
    assert read_snapshot(spark, root, "2024-01-01").count() == 2


def test_partitioned_write_records_its_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    stored = write_partitioned_parquet(spark.range(100).selectExpr("id", "id % 3 AS part"), path, ["part"])
    assert stored.count() == written_rows(spark, path) == 100


def test_wide_csv_exports_below_a_backup_folder(spark, tmp_path):
    """The root may lie in a folder named backup; only those below it are skipped."""
    root = tmp_path / "backup" / "exports"
    for folder in ("one", "backup"):
        (root / folder).mkdir(parents=True)
        names = [f"extra{i}" for i in range(100)] + ["Balance"]
        (root / folder / "x.csv").write_text(",".join(names) + "\n" + ",".join(["0"] * 100 + ["7"]) + "\n")
    rows = read_csv_by_header(spark, str(root), ["Balance"], exclude_folders=("backup",)).collect()
    assert [(r.source_file, r.Balance, r.missing_columns) for r in rows] == [("one/x.csv", "7", [])]


def test_numerals_end_at_the_end(spark):
    row = spark.createDataFrame([("12\n", "12")], "a string, b string").select(
        decimal_numeral("a"), decimal_numeral("b")).first()
    assert row[0] is None and row[1] == 12


def test_csv_folders_are_read_again_only_for_wide_files(spark, tmp_path, monkeypatch):
    from pyspark.sql import DataFrameReader

    from fintally.sources.csv_files import FIRST_WIDTH

    reads = []
    for kind in ("csv", "text"):
        monkeypatch.setattr(DataFrameReader, kind, lambda self, *a, _read=getattr(DataFrameReader, kind), _kind=kind, **k:
                            reads.append(_kind) or _read(self, *a, **k))
    (tmp_path / "acc").mkdir()
    (tmp_path / "acc/a.csv").write_text('A,B\n1,"x,\ny"\n2,z\n')
    assert [(r.row_no, r.A, r.B) for r in read_csv_by_header(spark, str(tmp_path), ["A", "B"]).orderBy("row_no").collect()] == [
        (1, "1", "x,\ny"), (2, "2", "z")]
    assert reads == ["csv"]
    more = FIRST_WIDTH * 3
    (tmp_path / "acc/b.csv").write_text(",".join([*[f"c{i}" for i in range(more)], "A"]) + "\n" + f'"{"long" * 2000}\n",' * more + "last\n")
    assert {(r.source_file, r.A) for r in read_csv_by_header(spark, str(tmp_path), ["A"]).collect()} == {
        ("acc/a.csv", "1"), ("acc/a.csv", "2"), ("acc/b.csv", "last")}
    assert reads == ["csv"] * 3
