"""Operators on decoded spreadsheet grids.

A grid is a DataFrame of (source_file, sheet_no, sheet, row_no, cells) with
``cells`` an array of text, one row per sheet row. Report-style sheets hold
titles, markers and stacked tables; these operators cut them into tables by
position without collecting anything: every positional rule is a window over
one sheet. The spreadsheet format caps a sheet at 1,048,576 rows, so a
per-sheet window is bounded whatever the total data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SHEET = ["source_file", "sheet_no"]


def cell(k: int, cells: str = "cells") -> Column:
    """0-based cell k of a row; NULL when the row is shorter."""
    return F.get(F.col(cells), k)


def _sheet_window(*extra: str) -> Window:
    return Window.partitionBy(*SHEET, *extra)


def cut_at_marker(grid: DataFrame, marker: str, column: int = 1) -> DataFrame:
    """Rows above the first row whose cell ``column`` equals ``marker``.

    A sheet without the marker gives no rows.
    """
    first = F.min(F.when(cell(column) == marker, F.col("row_no"))).over(_sheet_window())
    return grid.withColumn("_stop", first).where(F.col("row_no") < F.col("_stop")).drop("_stop")


def has_marker(grid: DataFrame, marker: str, column: int = 1) -> DataFrame:
    """One row per sheet of ``grid`` with a boolean ``has_marker``."""
    return grid.groupBy(*SHEET).agg(
        F.coalesce(F.bool_or(cell(column) == marker), F.lit(False)).alias("has_marker"))


def label_sections(grid: DataFrame, markers: list[str], column: int = 1) -> DataFrame:
    """Label each row below a marker with the nearest marker text above it.

    Marker rows themselves, rows above the first marker and sheets without
    markers are dropped.
    """
    is_marker = cell(column).isin(*markers)
    above = _sheet_window().orderBy("row_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (grid.withColumn("_is_marker", F.coalesce(is_marker, F.lit(False)))
            .withColumn("section", F.last(F.when(F.col("_is_marker"), cell(column)), ignorenulls=True)
                        .over(above))
            .where(~F.col("_is_marker") & F.col("section").isNotNull())
            .drop("_is_marker"))


def split_at_first_markers(grid: DataFrame, markers: list[str], column: int = 1,
                           require_all: bool = True) -> DataFrame:
    """Split sheets at the first occurrence of each marker.

    A section runs from its marker's first occurrence to the next such first
    occurrence or the sheet's end. Any marker row is dropped, and with
    ``require_all`` a sheet lacking one of the markers gives no rows.
    """
    text = cell(column)
    is_marker = F.coalesce(text.isin(*markers), F.lit(False))
    first_of_kind = F.min(F.when(is_marker, F.col("row_no"))).over(
        Window.partitionBy(*SHEET, text))
    above = _sheet_window().orderBy("row_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    labelled = (grid.withColumn("_is_marker", is_marker)
                .withColumn("_boundary", F.col("_is_marker") & (F.col("row_no") == first_of_kind))
                .withColumn("section", F.last(F.when(F.col("_boundary"), text), ignorenulls=True)
                            .over(above))
                .withColumn("_kinds", F.size(F.collect_set(F.when(F.col("_boundary"), text))
                                             .over(_sheet_window()))))
    if require_all:
        labelled = labelled.where(F.col("_kinds") == len(markers))
    return (labelled.where(~F.col("_is_marker") & F.col("section").isNotNull())
            .drop("_is_marker", "_boundary", "_kinds"))


def promote_header(rows: DataFrame, group_cols: list[str], first: int, last: int) -> DataFrame:
    """Use each group's first complete row as its header.

    Only cells ``first``..``last`` (0-based, inclusive) are kept, as
    ``row``; rows with a NULL among them are dropped, the first remaining row
    of each group (by row_no) becomes ``header``, and it and any later copy of
    it are removed. Values are then read by name with :func:`by_name`.
    """
    width = last - first + 1
    kept = (rows.withColumn("row", F.slice("cells", first + 1, width))
            .where((F.size("row") == width) & ~F.exists("row", lambda x: x.isNull())))
    header = F.min_by("row", "row_no").over(Window.partitionBy(*group_cols))
    return kept.withColumn("header", header).where(F.col("row") != F.col("header"))


def by_name(name: str, row: str = "row", header: str = "header") -> Column:
    """The cell of ``row`` under the header cell exactly equal to ``name`` (NULL if absent)."""
    return F.get(F.col(row), (F.array_position(F.col(header), name) - 1).cast("int"))


def sheet_records(grid: DataFrame) -> DataFrame:
    """Table-style sheets: the first row is the header, every later row a record.

    Adds ``header`` (the first row's cells), ``row`` (the record's cells) and
    ``index``, the 0-based position of the record in row_no order.
    """
    w = _sheet_window()
    return (grid.withColumn("header", F.min_by("cells", "row_no").over(w))
            .withColumn("_first", F.min("row_no").over(w))
            .where(F.col("row_no") > F.col("_first"))
            .withColumn("index", F.row_number().over(w.orderBy("row_no")) - 1)
            .withColumn("row", F.col("cells"))
            .drop("_first"))


def slice_rows(grid: DataFrame, start: int | None = None, end: int | None = None,
               position: str = "row_no") -> DataFrame:
    """Positional slice of every sheet.

    With only ``end``: positions up to and including it. With both: strictly
    between them. Otherwise: no rows.
    """
    pos = F.col(position)
    if end is None:
        return grid.limit(0)
    if start is None:
        return grid.where(pos <= end)
    return grid.where((pos > start) & (pos < end))
