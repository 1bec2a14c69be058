"""Writers at the end of a job: Parquet, dated snapshots, partitioned and
comma-delimited tables, and small one-part CSV reports.

Each writer returns what a reader should use next (a path or a DataFrame read
back from storage), so the result the caller sees is the stored one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Options for comma-delimited text: quote where needed, double embedded
# quotes, keep blanks and tabs, allow newlines inside quoted fields and write
# NULL as \N so it stays distinct from an empty string.
DELIMITED_OPTIONS = {
    "sep": ",",
    "lineSep": "\n",  # else a carriage return inside a text would end its row
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}


ROW_COUNT = "_row_count"


def _write_counted(df: DataFrame, path: str, write: Callable[[DataFrame], None]) -> None:
    """Write ``df`` and record how many rows went out, counted while they are written.

    The count is stored beside the data in a folder that table readers skip.
    """
    seen = Observation()
    write(df.observe(seen, F.count(F.lit(1)).alias("rows")))
    rows = df.sparkSession.createDataFrame([(seen.get["rows"],)], "rows bigint")
    rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{ROW_COUNT}")


def written_rows(spark: SparkSession, path: str) -> int:
    """The number of rows that the last write of a partitioned or delimited table recorded."""
    return spark.read.parquet(f"{path.rstrip('/')}/{ROW_COUNT}").first().rows


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write Parquet (failing if the path exists unless told otherwise) and read it back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def _clustered(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Cluster rows by partition values before a partitioned write.

    The ``rebalance`` hint groups rows of one partition value together (few
    files per folder) while adaptive execution splits a very large partition
    value over several tasks and merges small ones, so one busy month never
    becomes one huge task.
    """
    return df.hint("rebalance", *partition_cols)


def write_partitioned_parquet(df: DataFrame, path: str, partition_cols: list[str]) -> DataFrame:
    """Replace a Parquet table partitioned by ``partition_cols``."""
    _write_counted(_clustered(df, partition_cols), path,
                   lambda rows: rows.write.mode("overwrite").partitionBy(*partition_cols).parquet(path))
    return df.sparkSession.read.parquet(path)


def refresh_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> DataFrame:
    """Overwrite only the partitions present in ``df``; other partitions keep their files."""
    (_clustered(df, partition_cols)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols)
       .parquet(path))
    return df.sparkSession.read.parquet(path)


def write_delimited(df: DataFrame, path: str, partition_cols: list[str] | None = None,
                    header: bool = False) -> None:
    """Replace a comma-delimited text table (quoted where needed, NULL as \\N)."""
    source = _clustered(df, partition_cols) if partition_cols else df
    _write_counted(source, path, lambda rows: (
        rows.write.mode("overwrite").options(**DELIMITED_OPTIONS).option("header", str(header).lower())
        .partitionBy(*partition_cols or []).csv(path)))


def read_delimited(spark: SparkSession, path: str, schema: str, header: bool = False) -> DataFrame:
    """Read comma-delimited text written by :func:`write_delimited` with a declared schema."""
    return (spark.read.options(**DELIMITED_OPTIONS)
            .option("header", str(header).lower())
            .schema(schema).csv(path))


def write_csv_report(df: DataFrame, path: str, single_part: bool = True) -> None:
    """Write a small result as CSV with a header, optionally as one part file.

    One part means one task writes everything, so use it only for reports
    whose size is bounded (for example one row per charge point).
    """
    out = df.coalesce(1) if single_part else df
    out.write.mode("errorifexists").options(**DELIMITED_OPTIONS).option("header", "true").csv(path)


def write_snapshot(df: DataFrame, root: str, snapshot_date: dt.date | str) -> DataFrame:
    """Publish ``df`` as the snapshot of one run date.

    Snapshots live in ``root/snapshot_date=yyyy-MM-dd``; a rerun for the same
    date replaces only that date's folder, older snapshots stay. Returns the
    stored rows of that date.
    """
    day = snapshot_date if isinstance(snapshot_date, str) else snapshot_date.isoformat()
    folder = f"{root.rstrip('/')}/snapshot_date={day}"
    # the date's own folder is replaced, so a run without rows leaves none of an earlier run's
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_snapshot(spark: SparkSession, root: str, snapshot_date: str | None = None) -> DataFrame:
    """Read the snapshot of one date, or the latest one with rows when no date is given."""
    all_days = spark.read.parquet(root)
    if snapshot_date is None:
        latest = all_days.select(F.max("snapshot_date")).scalar()
        return all_days.where(F.col("snapshot_date") == latest).drop("snapshot_date")
    return all_days.where(F.col("snapshot_date") == F.lit(snapshot_date).cast("date")).drop("snapshot_date")
