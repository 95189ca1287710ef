"""Gridded forecast snapshots: validation, flattening and per-time winners.

A snapshot is one valid time of one forecast file, holding 2-D grids per
variable. Arrays are flattened row-major; position ``point_idx`` in the
flattened ``lat``/``long`` arrays is one grid point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustguard.functions.text import parse_two_digit_key
from gustguard.functions.wind import wind_direction, wind_speed
from gustguard.settings import Settings


def _has(name: str) -> Column:
    return F.map_contains_key(F.col("fields"), F.lit(name))


def _flat(name: str) -> Column:
    return F.flatten(F.col("fields")[name])


def checked_snapshots(snapshots: DataFrame, settings: Settings) -> DataFrame:
    """Snapshots of the chosen product with ts and the first failed test (or null)."""
    sizes = F.transform(F.map_values(F.col("fields")), lambda grid: F.coalesce(F.size(F.flatten(grid)), F.lit(-1)))
    has_uv = _has("Uwind") & _has("Vwind")
    complete = _has("lat") & _has("long") & (_has("WS") | has_uv) & (_has("WD") | has_uv)
    ts = parse_two_digit_key(F.col("time_key"))
    reason = (
        F.when(F.col("ts").isNull(), F.lit("BAD_TIME_KEY"))
        .when(~complete, F.lit("MISSING_FIELD"))
        .when(F.array_min("sizes") != F.array_max("sizes"), F.lit("UNEQUAL_LENGTH"))
        .when(F.array_min("sizes") < 0, F.lit("UNEQUAL_LENGTH"))
    )
    return (
        snapshots.where(F.col("source_file").startswith(settings.forecast_prefix))
        .withColumn("ts", ts)
        .withColumn("sizes", sizes)
        .withColumn("reason", reason)
    )


def forecast_snapshots(checked: DataFrame) -> DataFrame:
    """Usable snapshots with their size and sorted field names (and the grids)."""
    return checked.where(F.col("reason").isNull()).select(
        "source_file",
        "time_key",
        "ts",
        F.array_max("sizes").cast("int").alias("n_points"),
        F.array_sort(F.map_keys("fields")).alias("fields_present"),
        "fields",
    )


def forecast_snapshot_rejects(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select("source_file", "time_key", "reason")


def flat_wind_fields() -> list[Column]:
    """The wind grids of a snapshot flattened once, with flags for stored WS and WD."""
    return [
        _has("WS").alias("_has_ws"), _has("WD").alias("_has_wd"),
        _flat("WS").alias("_ws"), _flat("WD").alias("_wd"), _flat("Uwind").alias("_u"), _flat("Vwind").alias("_v"),
    ]


def wind_at(pos: Column) -> list[Column]:
    """ws and wd at a flattened position of the arrays from ``flat_wind_fields``."""
    u, v = F.get(F.col("_u"), pos), F.get(F.col("_v"), pos)
    ws = F.when(F.col("_has_ws"), F.get(F.col("_ws"), pos)).otherwise(wind_speed(u, v))
    wd = F.when(F.col("_has_wd"), F.get(F.col("_wd"), pos)).otherwise(wind_direction(u, v))
    return [ws.alias("ws"), wd.alias("wd")]


def flatten_forecast_grid(valid: DataFrame) -> DataFrame:
    """One row per grid point of every usable snapshot; each grid is flattened once."""
    flat = valid.select("source_file", "ts", _flat("lat").alias("_lat"), _flat("long").alias("_lon"), *flat_wind_fields())
    # A missing field counts as an empty grid, as one null array would void all points.
    fields = [F.coalesce(name, F.array().cast("array<double>")).alias(name) for name in ("_lat", "_lon", "_ws", "_wd", "_u", "_v")]
    points = flat.select("source_file", "ts", "_has_ws", "_has_wd", *fields).select(
        "source_file", "ts", "_has_ws", "_has_wd", F.posexplode(F.arrays_zip("_lat", "_lon", "_ws", "_wd", "_u", "_v")).alias("point_idx", "at")
    )
    return points.select(
        "source_file",
        "ts",
        "point_idx",
        F.col("at._lat").alias("grid_lat"),
        F.col("at._lon").alias("grid_lon"),
        F.when(F.col("_has_ws"), F.col("at._ws")).otherwise(wind_speed(F.col("at._u"), F.col("at._v"))).alias("ws"),
        F.when(F.col("_has_wd"), F.col("at._wd")).otherwise(wind_direction(F.col("at._u"), F.col("at._v"))).alias("wd"),
    )


def forecast_time_winners(valid: DataFrame) -> DataFrame:
    """Per valid time: how many usable snapshots carry it and the smallest file name."""
    return valid.groupBy("ts").agg(
        F.count("*").alias("n_files"), F.min("source_file").alias("winning_file")
    )


def with_layout(valid: DataFrame) -> DataFrame:
    """Add the flattened coordinate arrays and a hash id naming the layout."""
    return (
        valid.withColumn("lat_flat", _flat("lat"))
        .withColumn("lon_flat", _flat("long"))
        .withColumn("layout_id", F.xxhash64("lat_flat", "lon_flat"))
    )


def grid_layouts(valid: DataFrame) -> DataFrame:
    """Distinct coordinate layouts with the snapshots and period each covers."""
    return (
        with_layout(valid)
        .groupBy("layout_id", "lat_flat", "lon_flat")
        .agg(F.count("*").alias("n_snapshots"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )
