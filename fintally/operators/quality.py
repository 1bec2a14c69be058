"""Data-quality operators: whole-file gates and missing-value audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def reject_files(df: DataFrame, bad_row: Column | str, file_col: str = "source_file") -> DataFrame:
    """Drop every row of any file that holds at least one bad row.

    The verdict is a per-file aggregate (combined map-side, so one very large
    file costs no more than many small ones), and the rows of rejected files
    are removed with an anti join. Adaptive execution broadcasts the list of
    rejected files when its measured size is small and otherwise keeps a
    shuffle join with skew splitting.
    """
    flag = F.col(bad_row) if isinstance(bad_row, str) else bad_row
    rejected = (df.groupBy(file_col)
                .agg(F.max(F.coalesce(flag, F.lit(False)).cast("int")).alias("_bad"))
                .where(F.col("_bad") == 1)
                .select(file_col))
    return df.join(rejected, file_col, "left_anti")


def missing_cell_counts(df: DataFrame, columns: list[str], is_missing) -> DataFrame:
    """One row per column with the number of missing cells, plus a 'total' row.

    ``is_missing`` maps a column name to a boolean Column. All counts come
    from a single aggregation pass over the table.
    """
    counts = df.agg(*[F.count_if(is_missing(c)).alias(c) for c in columns])
    stack_args = ", ".join(f"'{c}', `{c}`" for c in columns)
    per_column = counts.selectExpr(
        f"stack({len(columns)}, {stack_args}) as (column_name, missing_cells)")
    total = counts.select(F.lit("total").alias("column_name"),
                          sum((F.col(c) for c in columns[1:]), F.col(columns[0])).alias("missing_cells"))
    return per_column.unionByName(total).select(
        "column_name", F.col("missing_cells").cast("bigint").alias("missing_cells"))
