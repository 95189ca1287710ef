"""Streaming weather derivation: each forecast batch becomes per-site values.

A batch's usable snapshots are reduced right away to the value at every
site's nearest grid point (the nearest point of a layout depends only on the
layout), and those small rows are landed. The maintained weather keeps, per
(site_id, ts), the row of the smallest source_file, so a later file with a
smaller name replaces a value and a larger one never does. Rejected
snapshots never land. A batch replayed after a stop lands identical rows
again, which the smallest-file rule absorbs, so the maintained table has no
doubled or lost rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustguard.plans import weather as W
from gustguard.plans.fleet import Fleet
from gustguard.session import materialize
from gustguard.settings import DEFAULT, Settings
from gustguard.sources import forecast
from gustguard.streaming.landing import table_stream

WEATHER = "site_id string, ts timestamp_ntz, ws double, wd double, grid_lat double, grid_lon double, point_idx int, source_file string"
WEATHER_COLUMNS = [column.split()[0] for column in WEATHER.split(", ")]


def land_site_weather(
    spark: SparkSession, folder: str, root: str, settings: Settings = DEFAULT, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    static = Fleet(spark, folder, settings)
    # Worked out once, not in every batch.
    sites = materialize(static.sites_needing_weather, "sites-needing-weather")
    stream = table_stream(spark, folder, "nwp_snapshots", max_files_per_trigger)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        valid = forecast.forecast_snapshots(forecast.checked_snapshots(batch, settings))
        rows = W.build_site_weather(sites, valid).select(*WEATHER_COLUMNS)
        rows.write.mode("append").parquet(f"{root}/weather/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{root}/checkpoint-weather")
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
    if available_now:
        query.awaitTermination()
    return query


def current_site_weather(spark: SparkSession, root: str) -> DataFrame:
    """The maintained weather: per (site_id, ts) the landed row of the smallest source_file; no rows before the first batch."""
    try:
        rows = spark.read.schema(WEATHER).parquet(f"{root}/weather")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], WEATHER)
    best = F.min(F.struct("source_file", *[c for c in WEATHER_COLUMNS if c not in ("site_id", "ts", "source_file")]))
    return rows.groupBy("site_id", "ts").agg(best.alias("b")).select(
        "site_id", "ts", "b.ws", "b.wd", "b.grid_lat", "b.grid_lon", "b.point_idx", "b.source_file"
    )
