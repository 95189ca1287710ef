"""The fleet context: raw inputs and the typed tables every job builds on.

``Fleet`` reads the four raw tables of one data folder and exposes each
derived table when a job first asks for it. Tables that several plans share are
written then; the others stay lazy, so Catalyst prunes what a job does not need.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustguard.functions.means import exact_mean
from gustguard.functions.timeparts import floor_hour
from gustguard.plans import weather as W
from gustguard.session import materialize, shuffled
from gustguard.settings import DEFAULT, Settings
from gustguard.sources import forecast, listing, metadata, production, weather_files
from gustguard.sources.tables import read_table


def hourly_means(readings: DataFrame) -> DataFrame:
    """Mean power, rows and values of each site's hours."""
    hours = readings.withColumn("hour_ts", floor_hour(F.col("ts"))).groupBy("site_id", "hour_ts")
    return hours.agg(exact_mean(F.col("mw")).alias("mw"), F.count("*").alias("n_rows"), F.count("mw").alias("n_values"))


class Fleet:
    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULT, tables: dict | None = None):
        self.spark = spark
        self.folder = folder
        self.settings = settings
        self._tables = dict(tables or {})

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.folder, name)
        return self._tables[name]

    # ---- files and sites -------------------------------------------------
    @cached_property
    def files(self) -> DataFrame:
        return listing.site_files(self.table("folder_listing"), self.settings)

    @cached_property
    def sites(self) -> DataFrame:
        """site_id, site_dir, n_files."""
        return listing.discover_sites(self.files)

    @cached_property
    def production_choice(self) -> DataFrame:
        return listing.select_production_file(self.sites, self.files, self.settings)

    @cached_property
    def layouts(self) -> DataFrame:
        return materialize(production.production_layouts(self.production_choice, self.table("csv_lines")), "layouts")

    @cached_property
    def power_sites(self) -> DataFrame:
        """Sites whose production file has a power column."""
        return self.layouts.where(F.col("power_index").isNotNull()).select("site_id")

    # ---- production --------------------------------------------------------
    @cached_property
    def parsed(self) -> DataFrame:
        return production.parsed_lines(self.layouts, self.table("csv_lines"))

    @cached_property
    def production(self) -> DataFrame:
        """site_id, ts, mw, line_no: one reading per timestamp (materialised)."""
        return materialize(production.normalize_production(self.parsed))

    @cached_property
    def quarantine(self) -> DataFrame:
        return production.production_quarantine(self.parsed)

    @cached_property
    def duplicates(self) -> DataFrame:
        return production.duplicate_timestamp_report(self.layouts, self.parsed)

    # ---- metadata ----------------------------------------------------------
    @cached_property
    def metadata_values(self) -> DataFrame:
        return metadata.parsed_records(self.sites, self.table("park_info_json"), self.settings)

    @cached_property
    def metadata(self) -> DataFrame:
        """site_id, has_record, capacity_mw, lat, lon."""
        return materialize(metadata.resolve_site_metadata(self.metadata_values, self.settings))

    @cached_property
    def provenance(self) -> DataFrame:
        return metadata.site_metadata_provenance(self.metadata_values)

    # ---- weather -----------------------------------------------------------
    @cached_property
    def weather_files(self) -> DataFrame:
        """(site_id, weather_path) of every site folder holding stored weather."""
        return listing.stored_weather_files(self.files, self.settings)

    @cached_property
    def stored_weather(self) -> DataFrame:
        readable = self.weather_files.join(self.power_sites, "site_id", "left_semi")
        return weather_files.read_stored_weather(readable, self.table("csv_lines"))

    @cached_property
    def checked_snapshots(self) -> DataFrame:
        return forecast.checked_snapshots(self.table("nwp_snapshots"), self.settings)

    @cached_property
    def valid_snapshots(self) -> DataFrame:
        return forecast.forecast_snapshots(self.checked_snapshots)

    @cached_property
    def sites_needing_weather(self) -> DataFrame:
        located = self.metadata.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        return (
            located.join(self.power_sites, "site_id", "left_semi")
            .join(self.weather_files, "site_id", "left_anti")
            .select("site_id", "lat", "lon")
        )

    @cached_property
    def nearest_grid_point(self) -> DataFrame:
        return W.nearest_grid_point(self.sites_needing_weather, self.valid_snapshots)

    @cached_property
    def derived_weather(self) -> DataFrame:
        return W.build_site_weather(self.sites_needing_weather, self.valid_snapshots)

    @cached_property
    def forecast_at_stored(self) -> DataFrame:
        """What ``derived_weather`` would hold for located sites that have stored weather."""
        located = self.metadata.where("lat is not null and lon is not null").select("site_id", "lat", "lon")
        return W.build_site_weather(located.join(self.weather_files, "site_id", "left_semi"), self.valid_snapshots)

    @cached_property
    def weather(self) -> DataFrame:
        """site_id, ts, ws, wd, source: the weather each site's detectors use."""
        return materialize(W.resolve_site_weather(self.stored_weather, self.derived_weather))

    # ---- profiles and routing ------------------------------------------------
    @cached_property
    def profile(self) -> DataFrame:
        """year, n_rows, first_ts, last_ts, n_null_mw per production site (materialised)."""
        sites = self.production.groupBy("site_id").agg(
            F.year(F.min("ts")).alias("year"),
            F.count("*").alias("n_rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count_if(F.col("mw").isNull()).alias("n_null_mw"),
        )
        return materialize(sites, "profile")

    @cached_property
    def overlap(self) -> DataFrame:
        """n_overlap per production site: timestamps also present in its weather."""
        # At most 60 rows for each site. Most readings fall on minutes that the weather never has, and need not move.
        minutes = F.broadcast(self.weather.select("site_id", F.minute("ts").alias("minute")).distinct())
        matched = (
            self.production.select("site_id", "ts", F.minute("ts").alias("minute"))
            .join(minutes, ["site_id", "minute"], "left_semi")
            .select("site_id", "ts")
            .join(shuffled(self.weather.select("site_id", "ts")), ["site_id", "ts"], "left_semi")
            .groupBy("site_id")
            .agg(F.count("*").alias("n_matched"))
        )
        return self.profile.select("site_id").join(matched, "site_id", "left").select(
            "site_id", F.coalesce("n_matched", F.lit(0)).cast("bigint").alias("n_overlap")
        )

    @cached_property
    def hourly(self) -> DataFrame:
        """Hourly mean power per site, bad readings included."""
        return materialize(hourly_means(self.production), "hourly-means")

    @cached_property
    def hourly_weather(self) -> DataFrame:
        """Complete hours: hourly power paired with weather stamped at the hour."""
        w = self.weather.select("site_id", F.col("ts").alias("hour_ts"), "ws", "wd")
        return (
            self.hourly.select("site_id", "hour_ts", "mw")
            .join(shuffled(w), ["site_id", "hour_ts"])
            .where(F.col("mw").isNotNull() & F.col("ws").isNotNull() & F.col("wd").isNotNull())
        )

    @cached_property
    def sample_gate(self) -> DataFrame:
        """Samples of each production site's models, and whether they suffice (materialised: every pass over a model's rows asks)."""
        s = self.settings
        hours = self.hourly_weather.groupBy("site_id").agg(F.count("*").alias("complete_hours"))
        valid = self.profile.select("site_id", (F.col("n_rows") - F.col("n_null_mw")).alias("valid_rows"))
        complete = F.coalesce("complete_hours", F.lit(0)).cast("bigint")
        gate = valid.join(hours, "site_id", "left").select(
            "site_id",
            complete.alias("complete_hours"),
            (complete >= s.min_complete_hours).alias("hybrid_ok"),
            "valid_rows",
            (F.col("valid_rows") > s.min_forest_rows).alias("forest_ok"),
        )
        return materialize(gate, "sample-gate")

    @cached_property
    def routes(self) -> DataFrame:
        """route, mode and year of every site (first matching rule wins)."""
        s = self.settings
        has_weather = self.weather.select("site_id").distinct().withColumn("has_weather", F.lit(True))
        c = F.col
        joined = (
            self.production_choice.select("site_id", "production_path")
            .join(self.layouts.select("site_id", "has_header", "power_index"), "site_id", "left")
            .join(self.profile.select("site_id", "year"), "site_id", "left")
            .join(has_weather, "site_id", "left")
            .join(self.overlap, "site_id", "left")
            .join(self.sample_gate.select("site_id", "complete_hours"), "site_id", "left")
        )
        wrong_year = F.lit(False) if s.hybrid_year is None else (c("year") != s.hybrid_year)
        route = (
            F.when(c("production_path").isNull(), "NO_PRODUCTION")
            .when(~c("has_header"), "EMPTY")
            .when(c("power_index").isNull(), "NO_POWER_COLUMN")
            .when(c("year").isNull(), "EMPTY")
            .when(wrong_year | c("has_weather").isNull() | (F.coalesce(c("n_overlap"), F.lit(0)) <= s.min_overlap), "ISOLATED")
            .when(F.coalesce(c("complete_hours"), F.lit(0)) < s.min_complete_hours, "ERROR_NO_DATA")
            .otherwise("HYBRID")
        )
        mode = F.when(c("route") == "HYBRID", F.lit("HYBRID")).when(c("route") == "ISOLATED", F.lit(s.isolated_mode()))
        return materialize(
            joined.withColumn("route", route).select("site_id", "route", mode.alias("mode"), c("year").cast("int").alias("year"))
        )

    def routed(self, route: str) -> DataFrame:
        """Sites of one route."""
        return self.routes.where(F.col("route") == route).select("site_id")

    @cached_property
    def capacity(self) -> DataFrame:
        """site_id, capacity_mw."""
        return self.metadata.select("site_id", "capacity_mw")
