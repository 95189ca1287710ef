"""Fleet outputs: per-site series written as site-partitioned tables, and status reports.

Every output is written into a fresh run folder under the cluster's shared
checkpoint folder (or a folder the caller names). Spark's commit protocol makes
each table appear whole or not at all, so a run stopped midway leaves no
partial table, and a rerun writes the same rows again into its own folder.

Series are range-partitioned on (site_id, ts) before writing: each part file
is in time order, and a site holding a large share of all readings is spread
over many write tasks instead of one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustguard.functions.text import csv_cells
from gustguard.plans import detect, reports
from gustguard.plans.fleet import Fleet
from gustguard.session import materialize, scratch_path, shuffled

SERIES_COLUMNS = ["site_id", "ts", "mw", "is_macro_outlier", "is_micro_outlier", "final_outlier"]


def run_folder(spark: SparkSession, output_root: str | None, name: str) -> str:
    """A fresh folder for one run, inside the caller's folder or else the checkpoint folder.

    A rerun never meets the files of an earlier run, whole or stopped midway.
    """
    if output_root is None:
        return scratch_path(spark, name)
    return f"{output_root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def store_folder(spark: SparkSession, output_root: str | None) -> str:
    """Where runs keep their series: the caller's folder, or else a fresh one."""
    return scratch_path(spark, "fleet-store") if output_root is None else output_root.rstrip("/")


def write_site_series(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` partitioned by site_id, time-ordered within each file; return the written rows."""
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        df.repartitionByRange(parts, "site_id", "ts")
        .sortWithinPartitions("site_id", "ts")
        .write.partitionBy("site_id")
        .format(fmt)
        .save(path)
    )
    return spark.read.schema(df.schema).format(fmt).load(path).select(*df.columns)


def write_table(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_ingested(fleet: Fleet, root: str) -> None:
    """Normalised production, site weather and rejected lines."""
    write_site_series(fleet.production, f"{root}/production")
    write_site_series(fleet.weather, f"{root}/weather")
    write_table(fleet.quarantine, f"{root}/quarantine")


def input_cells(fleet: Fleet) -> DataFrame:
    """``site_id, ts, input_cells``: names and texts of all columns of the line behind each reading."""
    lines = fleet.table("csv_lines")
    files = fleet.production_choice.select("site_id", F.col("production_path").alias("path"))
    headers = lines.where("line_no = 0").select("path", csv_cells(F.col("line")).alias("names"))
    data = lines.where("line_no > 0").join(files.join(headers, "path"), "path")
    pairs = F.arrays_zip(F.col("names").alias("name"), csv_cells(F.col("line")).alias("value"))
    cells = data.select("site_id", "line_no", pairs.cast("array<struct<name:string,value:string>>").alias("input_cells"))
    return fleet.production.select("site_id", "ts", "line_no").join(shuffled(cells), ["site_id", "line_no"]).drop("line_no")


def fleet_flags(fleet: Fleet, models) -> DataFrame:
    """Flags of every detected site: the weather-aware detector for HYBRID, power-only for ISOLATED.

    A site whose model failed has no rows; ``models.failures`` tells why.
    """
    s = fleet.settings
    routes = fleet.routes.select("site_id", "route", "mode")
    hybrid_sites = fleet.routed("HYBRID").join(models.weather_failures, "site_id", "left_anti")
    isolated_sites = fleet.routed("ISOLATED").join(models.time_of_day_failures, "site_id", "left_anti")
    hybrid_prod = fleet.production.join(hybrid_sites, "site_id", "left_semi")
    isolated_prod = fleet.production.join(isolated_sites, "site_id", "left_semi")
    hybrid = detect.detect_hybrid(hybrid_prod, models.hybrid_hourly_frame, s).select(*SERIES_COLUMNS)
    isolated = detect.detect_isolated(isolated_prod, fleet.capacity, models.time_of_day_anomalies, s).select(
        *SERIES_COLUMNS
    )
    return materialize(hybrid.unionByName(isolated).join(routes.select("site_id", "mode"), "site_id").select(
        "site_id", "ts", "mw", "mode", "is_macro_outlier", "is_micro_outlier", "final_outlier"
    ))


def fleet_summary(flags: DataFrame, fleet: Fleet) -> DataFrame:
    """site_id, year, mode, n_rows, flagged_pct of every detected site."""
    rate = reports.outlier_rate(flags)
    return (
        rate.join(fleet.routes.select("site_id", "year", "mode"), "site_id")
        .select("site_id", "year", "mode", "n_rows", "flagged_pct")
    )


def ingest_status(fleet: Fleet) -> DataFrame:
    """One status row per site: chosen file, metadata, row counts and weather source."""
    zero = F.lit(0).cast("bigint")
    rows = fleet.production.groupBy("site_id").agg(F.count("*").alias("n_rows"))
    rejected = fleet.quarantine.groupBy("site_id").agg(F.count("*").alias("n_rejected"))
    weather_rows = fleet.weather.groupBy("site_id").agg(F.count("*").alias("n_weather_rows"))
    derived = fleet.derived_weather.select("site_id").distinct().withColumn("_derived", F.lit(True))
    stored = fleet.weather_files.select("site_id").withColumn("_stored", F.lit(True))
    routes = fleet.routes.select("site_id", "route")
    skip = F.col("route").isin("NO_PRODUCTION", "EMPTY", "NO_POWER_COLUMN")
    status = F.when(skip, F.col("route")).otherwise(F.lit("LOADED"))
    weather_kept = status.isin("LOADED", "EMPTY")
    source = (
        F.when(~weather_kept, F.lit("NONE"))
        .when(F.col("_stored"), F.lit("STORED"))
        .when(F.col("_derived"), F.lit("DERIVED"))
        .otherwise(F.lit("NONE"))
    )
    return (
        fleet.production_choice.select("site_id", "production_path")
        .join(fleet.metadata.select("site_id", "capacity_mw", "lat", "lon"), "site_id", "left")
        .join(routes, "site_id", "left")
        .join(rows, "site_id", "left")
        .join(rejected, "site_id", "left")
        .join(weather_rows, "site_id", "left")
        .join(derived, "site_id", "left")
        .join(stored, "site_id", "left")
        .select(
            "site_id",
            "production_path",
            status.alias("status"),
            "capacity_mw",
            "lat",
            "lon",
            F.coalesce("n_rows", zero).alias("n_rows"),
            F.coalesce("n_rejected", zero).alias("n_rejected"),
            source.alias("weather_source"),
            F.when(weather_kept, F.coalesce("n_weather_rows", zero)).otherwise(zero).alias("n_weather_rows"),
        )
    )


def fleet_worst_weeks(flags: DataFrame) -> DataFrame:
    """Each detected site's worst week and the flagged readings of its slice."""
    weekly = reports.weekly_outlier_counts(flags)
    worst = materialize(reports.worst_week(weekly), "worst-weeks")
    end = F.col("week_end")
    return (
        flags.where(F.col("final_outlier"))
        .join(worst.select("site_id", "week_end"), "site_id")
        .where(F.col("ts").between(end - F.expr("INTERVAL 7 DAYS"), end))
        .select(
            "site_id", "week_end", "ts", "mw",
            F.when(F.col("is_macro_outlier"), "macro").otherwise("micro").alias("kind"),
        )
    )
