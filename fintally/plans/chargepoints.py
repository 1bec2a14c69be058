"""Electric-vehicle charge-point usage.

Input is ``charge_sessions``, one row per charging session as read from the
operator's CSV exports (types inferred). All statistics are aggregations by
charge point, combined map-side, so a busy charge point costs no more than a
quiet one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fintally.operators.ordering import running_aggregates
from fintally.sinks.files import write_csv_report, write_parquet
from fintally.sources.tables import read_table

# Durations are averaged as exact decimals so the rounded mean does not
# depend on how rows are split between tasks.
EXACT = "decimal(38,12)"


def chargepoint_stats(sessions: DataFrame) -> DataFrame:
    """Mean and longest plug-in duration per charge point, rounded half up to 2 places."""
    d = F.col("PluginDuration")
    return (sessions.groupBy(F.col("CPID").alias("chargepoint_id"))
            .agg(F.round(F.avg(d.cast(EXACT)), 2).cast("double").alias("avg_plugin_duration"),
                 F.round(F.max(d).cast(EXACT), 2).cast("double").alias("max_plugin_duration")))


def chargepoint_daily_usage(sessions: DataFrame) -> DataFrame:
    """Sessions, energy and plug-in hours per charge point and start date.

    Repeated rows of one ChargingEvent are identical, so exact duplicates are
    dropped first (one hash aggregation, combined map-side).
    """
    return (sessions.dropDuplicates()
            .groupBy(F.col("CPID").alias("cpid"), F.col("StartDate").alias("start_date"))
            .agg(F.countDistinct("ChargingEvent").alias("sessions"),
                 F.sum("Energy").alias("energy_kwh"),
                 F.sum("PluginDuration").alias("plugin_hours")))


def chargepoint_duration_quantiles(sessions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile duration per charge point."""
    q = F.percentile_approx("PluginDuration", [0.5, 0.9], accuracy)
    return (sessions.where(F.col("PluginDuration").isNotNull())
            .groupBy(F.col("CPID").alias("cpid"))
            .agg(F.count("PluginDuration").alias("n"), q.alias("_q"))
            .select("cpid", "n", F.col("_q")[0].alias("median_duration"),
                    F.col("_q")[1].alias("p90_duration")))


DAY_SECONDS = 86_400


def session_seconds(sessions: DataFrame) -> DataFrame:
    """``chargepoint_id, charging_event, start, end`` in seconds, without time zones or clock changes.

    A session whose times are no HH:MM:SS is left out; one that ends before it starts ends at its start.
    """
    def seconds(side: str) -> Column:
        parts = F.split(f"{side}Time", ":")
        return F.unix_date(f"{side}Date") * F.lit(DAY_SECONDS).cast("bigint") + sum(
            parts[i].cast("int") * size for i, size in enumerate((3600, 60, 1)))

    clock = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
    readable = sessions.where(F.col("StartTime").rlike(clock) & F.col("EndTime").rlike(clock)
                              & F.col("StartDate").isNotNull() & F.col("EndDate").isNotNull())
    return readable.select(F.col("CPID").alias("chargepoint_id"), F.col("ChargingEvent").alias("charging_event"),
                           seconds("Start").alias("start"), F.greatest(seconds("Start"), seconds("End")).alias("end"))


def wall_time(seconds: Column) -> Column:
    """Seconds of :func:`session_seconds` as the time on the clock."""
    return (F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))).cast("timestamp")


def daily_spans(sessions: DataFrame) -> DataFrame:
    """First start and last end of the sessions that start on one day at one charge point.

    No stretch of a day or more can be idle between them, so these spans say as much about long
    idle times as the sessions do.
    """
    return (sessions.groupBy("chargepoint_id", F.floor(F.col("start") / DAY_SECONDS).alias("day"))
            .agg(F.min("start").alias("start"), F.max("end").alias("end")))


def idle_alarms(spans: DataFrame, idle_seconds: int = DAY_SECONDS) -> DataFrame:
    """Idle times of more than ``idle_seconds`` (a day at least) that follow a session: ``chargepoint_id, idle_since, idle_until``.

    ``idle_until`` is NULL while no session has followed; such an idle time runs to the latest time known of any charge point.
    """
    own = Window.partitionBy("chargepoint_id").orderBy("day")
    now = spans.select(F.max("end")).scalar()
    ends = spans.select("chargepoint_id", F.max("end").over(own).alias("since"), F.lead("start").over(own).alias("until"))
    return (ends.where(F.coalesce("until", now) - F.col("since") > idle_seconds)
            .select("chargepoint_id", wall_time(F.col("since")).alias("idle_since"), wall_time(F.col("until")).alias("idle_until")))


def overlapping_charge_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions that share time with others at the same charge point, which can't all be true, with the number of those others.

    A session overlaps all that start before its end, but for those that ended by its start. Both are running counts over the charge
    point's times, so no pairs are built and a busy charge point spreads over many tasks. Repeated rows count once.
    """
    own = session_seconds(sessions).where(F.col("end") > F.col("start")).groupBy("chargepoint_id", "charging_event").agg(
        F.min("start").alias("start"), F.max("end").alias("end"))
    # at one moment: what ends, then who starts and asks for it, then who ends and asks for starts, then what starts
    marks = F.array(*[F.struct(F.col(at).alias("at"), F.lit(step).alias("step"))
                      for at, step in (("end", 0), ("start", 1), ("end", 2), ("start", 3))])
    counted = running_aggregates(
        own.select("chargepoint_id", "charging_event", "start", "end", F.explode(marks).alias("mark")).select("*", "mark.*").drop("mark"),
        ["chargepoint_id"], [F.col("at").asc(), F.col("step").asc()],
        {"ended": ("sum", (F.col("step") == 0).cast("bigint"), False), "started": ("sum", (F.col("step") == 3).cast("bigint"), False)})
    per_session = counted.where("step IN (1, 2)").groupBy("chargepoint_id", "charging_event", "start", "end").agg(
        (F.max(F.when(F.col("step") == 2, F.col("started"))) - F.max(F.when(F.col("step") == 1, F.col("ended"))) - 1).alias("overlaps"))
    return per_session.where("overlaps > 0").select(
        "chargepoint_id", "charging_event", wall_time(F.col("start")).alias("start_time"), wall_time(F.col("end")).alias("end_time"), "overlaps")


def read_session_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read charge session CSV files with a header, inferring column types."""
    return (spark.read.option("header", "true").option("inferSchema", "true")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(paths))


def run_chargepoint_etl(spark: SparkSession, csv_paths: str | list[str], parquet_path: str,
                        report_path: str | None = None) -> DataFrame:
    """Extract session CSV files, compute per-point statistics, load them.

    The statistics are written as Parquet to ``parquet_path`` (which must not
    exist) and optionally as a one-part CSV report. Returns the stored rows.
    """
    stats = read_session_csv(spark, csv_paths).transform(chargepoint_stats)
    stored = write_parquet(stats, parquet_path)
    if report_path:
        write_csv_report(stored, report_path)
    return stored


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "charge_sessions")


def chargepoint_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return chargepoint_stats(_sessions(spark, data_dir))


def overlapping_charge_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return overlapping_charge_sessions(_sessions(spark, data_dir))


def chargepoint_daily_usage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return chargepoint_daily_usage(_sessions(spark, data_dir))


def chargepoint_duration_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return chargepoint_duration_quantiles(_sessions(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)

CHARGEPOINT_STATS_SQL = """
SELECT CPID AS chargepoint_id,
       CAST(ROUND(AVG(CAST(PluginDuration AS DECIMAL(38,12))), 2) AS DOUBLE) AS avg_plugin_duration,
       CAST(ROUND(CAST(MAX(PluginDuration) AS DECIMAL(38,12)), 2) AS DOUBLE) AS max_plugin_duration
FROM charge_sessions GROUP BY CPID"""

CHARGEPOINT_DAILY_USAGE_SQL = """
SELECT CPID AS cpid, StartDate AS start_date, COUNT(DISTINCT ChargingEvent) AS sessions,
       SUM(Energy) AS energy_kwh, SUM(PluginDuration) AS plugin_hours
FROM (SELECT DISTINCT * FROM charge_sessions) GROUP BY 1, 2"""

_SESSIONS_CTE = """sessions AS (
  SELECT CPID, ChargingEvent, MIN(s) AS s, MAX(GREATEST(s, e)) AS e FROM (
    SELECT *, StartDate + CAST(StartTime AS TIME) AS s, EndDate + CAST(EndTime AS TIME) AS e FROM charge_sessions) GROUP BY 1, 2)"""

OVERLAPPING_CHARGE_SESSIONS_SQL = f"""WITH {_SESSIONS_CTE}
SELECT a.CPID, a.ChargingEvent, a.s, a.e, COUNT(*) AS overlaps
FROM sessions a JOIN sessions b ON a.CPID = b.CPID AND a.ChargingEvent <> b.ChargingEvent AND a.s < b.e AND b.s < a.e
WHERE a.s < a.e AND b.s < b.e GROUP BY 1, 2, 3, 4"""

IDLE_ALARMS_SQL = f"""WITH {_SESSIONS_CTE}, busy AS (
  SELECT CPID, MAX(e) OVER (PARTITION BY CPID ORDER BY s, e) AS since, LEAD(s) OVER (PARTITION BY CPID ORDER BY s, e) AS until FROM sessions)
SELECT CPID AS chargepoint_id, since AS idle_since, until AS idle_until FROM busy
WHERE COALESCE(until, (SELECT MAX(e) FROM sessions)) - since > INTERVAL 24 HOUR"""
