"""Brand-pair figures: removing redundant mirrored rows, and typed loading.

``brand_pairs`` holds (brand1, brand2, year, custom1..custom4). A pair often
appears twice, once per order of the brands. When both rows of a mirrored
pair agree within themselves (custom1 = custom3 and custom2 = custom4), one
of them is redundant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fintally.sources.tables import job_folder, read_table

PAIR_COLUMNS = ["brand1", "brand2", "year", "custom1", "custom2", "custom3", "custom4"]


def _agrees() -> Column:
    c1, c2, c3, c4 = (F.col(f"custom{i}") for i in range(1, 5))
    return F.coalesce((c1 == c3) & (c2 == c4), F.lit(False))


def mirrored_pair_dedup(pairs: DataFrame) -> DataFrame:
    """Drop the row with brand1 > brand2 of an agreeing mirrored pair.

    An anti join against the agreeing rows with their brands swapped finds
    the redundant rows; repeated identical rows stay or go together. NULL
    brands or figures never match, so such rows always stay.
    """
    mirrors = (pairs.where(_agrees())
               .select(F.col("year").alias("_m_year"), F.col("brand2").alias("_m_b1"),
                       F.col("brand1").alias("_m_b2"))
               .distinct())
    drop_if = ((F.col("year") == F.col("_m_year")) & (F.col("brand1") == F.col("_m_b1"))
               & (F.col("brand2") == F.col("_m_b2")) & _agrees() & (F.col("brand1") > F.col("brand2")))
    return pairs.join(mirrors, drop_if, "left_anti").select(*PAIR_COLUMNS)


BRANDS_DDL = ("brand1 VARCHAR(20), brand2 VARCHAR(20), year INT, "
              "custom1 INT, custom2 INT, custom3 INT, custom4 INT")


def load_typed_table(spark: SparkSession, name: str, ddl: str, rows: DataFrame,
                     location: str) -> DataFrame:
    """Drop and recreate a declared table, insert ``rows`` by name and scan it.

    Spark checks declared character lengths on insert, so a value longer than
    its VARCHAR length fails the load instead of being cut. The table keeps an
    explicit location so a leftover folder never blocks the re-creation.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet LOCATION '{location}'")
    columns = [f.name for f in spark.table(name).schema.fields]
    rows.select(*columns).write.insertInto(name, overwrite=True)
    return spark.table(name)


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables


def mirrored_pair_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mirrored_pair_dedup(read_table(spark, data_dir, "brand_pairs"))


def typed_table_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the declared ``brands`` table and load every brand pair into it."""
    return load_typed_table(spark, "brands", BRANDS_DDL, read_table(spark, data_dir, "brand_pairs"),
                            job_folder(spark, "typed_table_load/brands"))


MIRRORED_PAIR_DEDUP_SQL = """
SELECT p.* FROM brand_pairs p
WHERE NOT (p.custom1 = p.custom3 AND p.custom2 = p.custom4 AND p.brand1 > p.brand2
           AND EXISTS (SELECT 1 FROM brand_pairs m
                       WHERE m.year = p.year AND m.brand1 = p.brand2 AND m.brand2 = p.brand1
                         AND m.custom1 = m.custom3 AND m.custom2 = m.custom4))
   OR p.custom1 IS NULL OR p.custom2 IS NULL OR p.custom3 IS NULL OR p.custom4 IS NULL
   OR p.brand1 IS NULL OR p.brand2 IS NULL OR p.year IS NULL"""

TYPED_TABLE_LOAD_SQL = "SELECT brand1, brand2, year, custom1, custom2, custom3, custom4 FROM brand_pairs"
