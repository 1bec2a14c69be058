"""Reading folders of CSV exports whose files each carry their own header.

Spark's CSV reader matches the columns of many files by position, using the
header of one file for all. Exports from different periods or banks may
order their columns differently or add extras, and a positional read would
silently swap values. This reader makes one headerless pass over all files,
keeping every record's cells as an array together with its file and
position, and stores that once. Only where a record is wider than the columns
read does a second pass take them all. Each file's first record is its header (one
small row per file); every other record takes its values by header name, so
column order and extra columns no longer matter. A wanted column that a file
lacks comes back NULL and is listed in ``missing_columns``. No file list
passes through the driver.

Each row gets ``source_file`` (relative to ``relative_to``), the folder name
as ``account`` and its 1-based ``row_no`` within the file, numbered with the
skew-safe :func:`~fintally.operators.ordering.sequence_number`.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fintally.operators.ordering import sequence_number
from fintally.sources.tables import materialize

CSV_READ_OPTIONS = {
    "header": "false",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    # the reader's buffer is made anew for each file, and most exports are small
    "inputBufferSize": "65536",
}


#: Columns that the first pass reads. Wider files are read again, with all of theirs.
FIRST_WIDTH = 16


def _plain(path: str) -> str:
    return re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//)?", "/", path).replace("//", "/").rstrip("/")


def read_csv_by_header(spark: SparkSession, root: str, columns: list[str], glob: str = "*.csv",
                       exclude_folders: tuple[str, ...] = (), relative_to: str | None = None) -> DataFrame:
    """Read every CSV file under ``root`` picking ``columns`` by each file's header.

    Returns ``source_file``, ``row_no``, ``account``, the wanted columns as
    text and ``missing_columns`` (wanted names absent from that file's header).
    Files inside a folder below ``root`` that is named in ``exclude_folders`` are
    skipped.
    """
    base = _plain(relative_to or root) + "/"
    plain_path = F.regexp_replace(F.regexp_replace("_path", r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//)?", "/"),
                                  "//+", "/")
    below_root = F.regexp_replace(plain_path, "^" + re.escape(_plain(root)), "")

    def scan(width: int) -> DataFrame:
        schema = ", ".join(f"`_c{i}` string" for i in range(width))
        records = (spark.read.options(**CSV_READ_OPTIONS).option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
                   .option("columnNameOfCorruptRecord", "_odd").schema(f"{schema}, `_odd` string").csv(root)
                   .select(F.col("_metadata.file_path").alias("_path"),
                           F.col("_metadata.file_block_start").alias("_block"),
                           F.monotonically_increasing_id().alias("_pos"),
                           F.array(*[F.col(f"_c{i}") for i in range(width)]).alias("_cells"),
                           # the text of a record with another number of cells; it has a comma fewer than cells at least
                           (F.regexp_count("_odd", F.lit(",")) + 1).alias("_most_cells")))
        for folder in exclude_folders:
            records = records.where(~below_root.contains(f"/{folder}/"))
        # positions are taken during the scan, so the scan is stored once and both
        # the header table and the records below read the same numbering
        return materialize(records, "csv_records")

    records = scan(FIRST_WIDTH)
    widest = records.agg(F.max("_most_cells")).first()[0] or 0
    if widest > FIRST_WIDTH:
        records = scan(widest)
    numbered = sequence_number(records.drop("_most_cells"), [F.col("_block").asc(), F.col("_pos").asc()], ["_path"], "_record")
    headers = numbered.where("_record = 1").select(F.col("_path").alias("_h_path"), F.col("_cells").alias("_header"))
    rows = numbered.where("_record > 1").join(headers, F.col("_path") == F.col("_h_path"))
    picked = [F.get("_cells", (F.array_position("_header", F.lit(c)) - 1).cast("int")).alias(c)
              for c in columns]
    wanted = F.array(*[F.lit(c) for c in columns])
    return rows.select(
        F.regexp_replace(plain_path, "^" + re.escape(base), "").alias("source_file"),
        (F.col("_record") - 1).alias("row_no"),
        F.regexp_extract("_path", r"/([^/]+)/[^/]+$", 1).alias("account"), *picked,
        # the header array is padded with NULLs, so test membership by position
        F.filter(wanted, lambda c: F.array_position("_header", c) == 0).alias("missing_columns"))
