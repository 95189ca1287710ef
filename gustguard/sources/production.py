"""Production files: header layouts, parsed readings, rejected lines, repeats.

Each file is parsed with its own header line, joined on ``path``; one file's
layout never applies to another file's lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustguard.functions.text import cell_at, csv_cells, parse_decimal, parse_local_time
from gustguard.functions.timeparts import hour_number

TIME_NAME = "TIME"
POWER_MARKERS = ("MW", "Power")


def _power_index(cells: Column, time_index: Column) -> Column:
    def is_power(i: Column) -> Column:
        name = F.get(cells, i)
        hit = F.lit(False)
        for marker in POWER_MARKERS:
            hit = hit | name.contains(marker)
        return (i != time_index) & hit

    return F.get(F.filter(F.sequence(F.lit(0), F.size(cells) - 1), is_power), 0)


def production_layouts(choice: DataFrame, lines: DataFrame) -> DataFrame:
    """Time and power columns of each chosen production file, from its header.

    ``choice`` holds (site_id, production_path); sites without a path are dropped.
    Output: site_id, production_path, time_column, power_column, n_columns,
    time_index, power_index, has_header.
    """
    headers = lines.where(F.col("line_no") == 0).select(
        F.col("path").alias("production_path"), csv_cells(F.col("line")).alias("cells")
    )
    cells = F.col("cells")
    time_pos = F.array_position(cells, F.lit(TIME_NAME))
    time_index = F.when(time_pos > 0, time_pos - 1).otherwise(F.lit(0)).cast("int")
    laid = (
        choice.where(F.col("production_path").isNotNull())
        .select("site_id", "production_path")
        .join(headers, "production_path", "left")
        .withColumn("time_index", F.when(cells.isNotNull(), time_index))
        .withColumn("power_index", F.when(cells.isNotNull(), _power_index(cells, F.col("time_index"))).cast("int"))
    )
    return laid.select(
        "site_id",
        "production_path",
        F.get(cells, F.col("time_index")).alias("time_column"),
        F.get(cells, F.col("power_index")).alias("power_column"),
        F.coalesce(F.size(cells), F.lit(0)).cast("int").alias("n_columns"),
        "time_index",
        "power_index",
        cells.isNotNull().alias("has_header"),
    )


def parsed_lines(layouts: DataFrame, lines: DataFrame) -> DataFrame:
    """Every data line of each usable production file, parsed.

    Output: site_id, path, line_no, raw_time, ts (null when unreadable), mw.
    """
    usable = layouts.where(F.col("power_index").isNotNull()).select(
        "site_id", F.col("production_path").alias("path"), "time_index", "power_index"
    )
    data = lines.where(F.col("line_no") >= 1).join(usable, "path")
    cells = csv_cells(F.col("line"))
    return (
        data.select("site_id", "path", "line_no", cells.alias("cells"), "time_index", "power_index")
        .select(
            "site_id",
            "path",
            "line_no",
            cell_at(F.col("cells"), F.col("time_index")).alias("raw_time"),
            parse_decimal(cell_at(F.col("cells"), F.col("power_index"))).alias("mw"),
        )
        .withColumn("ts", parse_local_time(F.col("raw_time")))
    )


def keep_first_line(parsed: DataFrame, value_cols: list[str]) -> DataFrame:
    """One row per (site_id, ts): the line with the smallest line_no wins.

    Lines are dealt out by site and hour. That spreads a large site over all
    tasks and keeps the readings of an hour in one file, so that hourly totals
    are nearly complete before they move. ``min_by`` keeps the first line's value
    even when it is null, and, unlike the minimum of a struct, runs as a hash
    aggregate (no sort). Lines without a readable time are dealt out by number and
    dropped last: a filter before the aggregate would parse every line twice.
    """
    return (
        parsed.withColumn("_dealt", F.coalesce(hour_number(F.col("ts")), F.col("line_no")))
        .repartition("site_id", "_dealt")
        .groupBy("site_id", "_dealt", "ts")
        .agg(*[F.min_by(c, "line_no").alias(c) for c in value_cols], F.min("line_no").alias("line_no"), F.count("ts").alias("_readable"))
        .where(F.col("_readable") > 0)
        .drop("_dealt", "_readable")
    )


def normalize_production(parsed: DataFrame) -> DataFrame:
    """One power reading per (site_id, ts) in the file's own unit."""
    return keep_first_line(parsed, ["mw"]).select("site_id", "ts", "mw", "line_no")


def production_quarantine(parsed: DataFrame) -> DataFrame:
    """Data lines whose time cannot be read, set aside with the reason."""
    return parsed.where(F.col("ts").isNull()).select(
        "site_id", "path", "line_no", "raw_time", F.lit("BAD_TIME").alias("reason")
    )


def duplicate_timestamp_report(layouts: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per site: readable lines, distinct readings, dropped and conflicting repeats."""
    by_ts = Window.partitionBy("site_id", "ts").orderBy("line_no")
    ranked = (
        parsed.where(F.col("ts").isNotNull())
        .withColumn("rank", F.row_number().over(by_ts))
        .withColumn("kept_mw", F.first("mw").over(by_ts.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    )
    counts = ranked.groupBy("site_id").agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.col("rank") == 1).alias("n_readings"),
        F.count_if((F.col("rank") > 1) & ~F.col("mw").eqNullSafe(F.col("kept_mw"))).alias("n_conflicting"),
    )
    sites = layouts.where(F.col("power_index").isNotNull()).select("site_id")
    zero = F.lit(0).cast("bigint")
    return (
        sites.join(counts, "site_id", "left")
        .select(
            "site_id",
            F.coalesce("n_lines", zero).alias("n_lines"),
            F.coalesce("n_readings", zero).alias("n_readings"),
            (F.coalesce("n_lines", zero) - F.coalesce("n_readings", zero)).alias("n_dropped"),
            F.coalesce("n_conflicting", zero).alias("n_conflicting"),
        )
    )
