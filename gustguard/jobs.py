"""Fleet jobs: one function per result table, each taking (spark, folder).

``folder`` holds the raw Parquet tables (folder_listing, csv_lines,
park_info_json, nwp_snapshots). Each job returns a DataFrame with the columns
that its docstring names; tables that several plans share are written first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustguard.plans import detect, reports
from gustguard.plans.fleet import Fleet
from gustguard.session import materialize, shuffled
from gustguard.settings import DEFAULT, Settings
from gustguard.sources import forecast


def _fleet(spark: SparkSession, folder: str, settings: Settings | None = None) -> Fleet:
    return Fleet(spark, folder, settings or DEFAULT)


# ---- files and sites ---------------------------------------------------------

def discover_sites(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, n_files: every directory directly under the data root."""
    return _fleet(spark, folder).sites.select("site_id", "n_files")


def select_production_file(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, production_path, n_candidates."""
    return _fleet(spark, folder).production_choice.select("site_id", "production_path", "n_candidates")


def production_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, production_path, time_column, power_column, n_columns."""
    return _fleet(spark, folder).layouts.select(
        "site_id", "production_path", "time_column", "power_column", "n_columns"
    )


def normalize_production(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, ts, mw, line_no: one reading per timestamp, first line wins."""
    return _fleet(spark, folder).production


def production_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, path, line_no, raw_time, reason: data lines with unreadable time, written as a table."""
    return materialize(_fleet(spark, folder).quarantine, "quarantine")


def duplicate_timestamp_report(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, n_lines, n_readings, n_dropped, n_conflicting."""
    return _fleet(spark, folder).duplicates


def resolve_site_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, has_record, capacity_mw, lat, lon."""
    return _fleet(spark, folder).metadata


def site_metadata_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, capacity_source, coord_source, info_disagrees."""
    return _fleet(spark, folder).provenance


def read_stored_weather(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, ts, ws, wd from each site's stored weather file."""
    return _fleet(spark, folder).stored_weather


def site_profile(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, year, n_rows, first_ts, last_ts, n_null_mw."""
    return _fleet(spark, folder).profile


# ---- forecasts and weather -----------------------------------------------------

def forecast_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """source_file, time_key, ts, n_points, fields_present of usable snapshots."""
    return _fleet(spark, folder).valid_snapshots.drop("fields")


def forecast_snapshot_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """source_file, time_key, reason of unusable snapshots."""
    return forecast.forecast_snapshot_rejects(_fleet(spark, folder).checked_snapshots)


def flatten_forecast_grid(spark: SparkSession, folder: str) -> DataFrame:
    """source_file, ts, point_idx, grid_lat, grid_lon, ws, wd."""
    return forecast.flatten_forecast_grid(_fleet(spark, folder).valid_snapshots)


def forecast_time_winners(spark: SparkSession, folder: str) -> DataFrame:
    """ts, n_files, winning_file."""
    return forecast.forecast_time_winners(_fleet(spark, folder).valid_snapshots)


def sites_needing_weather(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, lat, lon of located sites without stored weather."""
    return _fleet(spark, folder).sites_needing_weather


def nearest_grid_point(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, grid_lat, grid_lon, point_idx, distance, n_snapshots, first_ts, last_ts."""
    return _fleet(spark, folder).nearest_grid_point.select(
        "site_id", "grid_lat", "grid_lon", "point_idx", "distance", "n_snapshots", "first_ts", "last_ts"
    )


def build_site_weather(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """site_id, ts, ws, wd, grid_lat, grid_lon, point_idx, source_file, written per site in time order."""
    from gustguard.plans import outputs

    root = outputs.run_folder(spark, output_root, "site-weather")
    return outputs.write_site_series(_fleet(spark, folder).derived_weather, f"{root}/weather")


def derived_weather_variables(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, ts, variable, value of every field at each derived row's point."""
    fleet = _fleet(spark, folder)
    from gustguard.plans.weather import derived_weather_variables as variables

    return variables(fleet.sites_needing_weather, fleet.valid_snapshots)


def resolve_site_weather(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, ts, ws, wd, source ('STORED' or 'DERIVED')."""
    return _fleet(spark, folder).weather


def timestamp_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, n_overlap."""
    return _fleet(spark, folder).overlap


def site_weather_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, source, n_rows, first_ts, last_ts, n_null_ws, n_overlap, complete_hours."""
    return reports.site_weather_coverage(_fleet(spark, folder))


# ---- hourly frames and routing -------------------------------------------------

def hourly_means(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, hour_ts, mw, n_rows, n_values."""
    return _fleet(spark, folder).hourly


def hourly_weather_join(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, hour_ts, mw, ws, wd of complete hours."""
    return _fleet(spark, folder).hourly_weather


def sample_gate(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, complete_hours, hybrid_ok, valid_rows, forest_ok."""
    return _fleet(spark, folder).sample_gate


def route_sites(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, route, mode, year."""
    return _fleet(spark, folder).routes


def fleet_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """route, mode, n_sites."""
    return _fleet(spark, folder).routes.groupBy("route", "mode").agg(F.count("*").alias("n_sites"))


def output_labels(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, output_name, output_path, mode of detected sites."""
    return reports.output_labels(_fleet(spark, folder))


def hybrid_rule_flags(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, hour_ts, mw, ws, wd, is_negative, is_no_wind, is_high_output."""
    fleet = _fleet(spark, folder)
    return reports.hybrid_rules(fleet)


def hybrid_hour_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, hours, n_negative, n_no_wind, n_high_output, n_rule_hours."""
    return reports.hybrid_hour_breakdown(reports.hybrid_rules(_fleet(spark, folder)))


def detect_hybrid_rules_only(spark: SparkSession, folder: str) -> DataFrame:
    """Weather-aware flags from the hourly rules alone, then the sigma-5 micro tests."""
    fleet = _fleet(spark, folder)
    prod = fleet.production.join(fleet.routed("HYBRID"), "site_id", "left_semi")
    return detect.detect_hybrid_rules_only(prod, reports.hybrid_rules(fleet), fleet.settings).select(
        "site_id", "ts", "mw", *detect.FLAGS
    )


# ---- statistical detector and its reports ----------------------------------------

def detect_statistical(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, ts, mw and the three flags for every reading of every site."""
    return reports.statistical(_fleet(spark, folder)).select("site_id", "ts", "mw", *detect.FLAGS)


def centered_rolling_stats(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, ts, mw, roll_mean, roll_std, trailing_std of non-macro readings."""
    flagged = reports.statistical(_fleet(spark, folder), keep_stats=True)
    return flagged.where(~F.col("is_macro_outlier")).select(
        "site_id", "ts", "mw", "roll_mean", "roll_std", "trailing_std"
    )


def frozen_sensor_runs(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, run_start, run_end, n_rows, mw: one row per frozen stretch."""
    return reports.frozen_sensor_runs(reports.statistical(_fleet(spark, folder), keep_stats=True))


def statistical_flag_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Per site: rows, nulls and readings breaking each statistical rule."""
    return reports.statistical_flag_breakdown(reports.statistical(_fleet(spark, folder), keep_stats=True))


def flagged_points(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, ts, mw, kind ('macro' or 'micro') of every flagged reading."""
    return reports.flagged_points(reports.statistical(_fleet(spark, folder)))


def weekly_outlier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, week_end, n_flagged: flagged readings per Monday-to-Sunday week."""
    return reports.weekly_outlier_counts(reports.statistical(_fleet(spark, folder)))


def worst_week(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, week_end, n_flagged: each site's week with the most flags."""
    return reports.worst_week(reports.weekly_outlier_counts(reports.statistical(_fleet(spark, folder))))


def worst_week_slice(spark: SparkSession, folder: str) -> DataFrame:
    """The statistical series around each site's worst week."""
    fleet = _fleet(spark, folder)
    flagged = reports.statistical(fleet)
    return reports.worst_week_slice(flagged, fleet.settings).select("site_id", "ts", "mw", *detect.FLAGS)


def worst_week_points(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, ts, mw, kind of the flagged readings in each worst-week slice."""
    fleet = _fleet(spark, folder)
    return reports.flagged_points(reports.worst_week_slice(reports.statistical(fleet), fleet.settings))


def statistical_summary(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, year, n_rows, flagged_pct of the statistical detector."""
    fleet = _fleet(spark, folder)
    return reports.outlier_rate(reports.statistical(fleet)).join(
        fleet.profile.select("site_id", "year"), "site_id"
    ).select("site_id", "year", "n_rows", "flagged_pct")


# ---- forests and model-based detectors -------------------------------------------

def _models(spark: SparkSession, folder: str):
    from gustguard.plans.models import SiteModels

    return SiteModels(_fleet(spark, folder))


def weather_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, hour_ts, score, is_anomaly of weather-aware sites' complete hours."""
    return _models(spark, folder).weather_anomalies


def time_of_day_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, ts, score, is_anomaly of power-only sites' readings."""
    return _models(spark, folder).time_of_day_anomalies


def isolation_forest_model(spark: SparkSession, folder: str) -> DataFrame:
    """model, site_id, tree, node, depth, feature, split, left, right, size, sample_size."""
    return _models(spark, folder).model_nodes


def hybrid_hourly_frame(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, hour_ts, mw, ws, wd, is_anomaly, is_macro_outlier."""
    return _models(spark, folder).hybrid_hourly_frame.select(
        "site_id", "hour_ts", "mw", "ws", "wd", "is_anomaly", "is_macro_outlier"
    )


def forest_veto_report(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, hours, n_anomalies, n_vetoed, n_kept per weather-aware site."""
    frame = _models(spark, folder).hybrid_hourly_frame
    return frame.groupBy("site_id").agg(
        F.count("*").alias("hours"),
        F.count_if("is_anomaly").alias("n_anomalies"),
        F.count_if(F.col("is_anomaly") & F.col("is_high_output")).alias("n_vetoed"),
    ).withColumn("n_kept", F.col("n_anomalies") - F.col("n_vetoed"))


def detect_hybrid(spark: SparkSession, folder: str) -> DataFrame:
    """Weather-aware flags for every reading of the sites routed HYBRID."""
    models = _models(spark, folder)
    fleet = models.fleet
    sites = fleet.routed("HYBRID").join(models.weather_failures, "site_id", "left_anti")
    prod = fleet.production.join(sites, "site_id", "left_semi")
    return detect.detect_hybrid(prod, models.hybrid_hourly_frame, fleet.settings).select(
        "site_id", "ts", "mw", *detect.FLAGS
    )


def detect_isolated(spark: SparkSession, folder: str) -> DataFrame:
    """Power-only flags for every reading of the sites routed ISOLATED."""
    models = _models(spark, folder)
    fleet = models.fleet
    sites = fleet.routed("ISOLATED").join(models.time_of_day_failures, "site_id", "left_anti")
    prod = fleet.production.join(sites, "site_id", "left_semi")
    return detect.detect_isolated(prod, fleet.capacity, models.time_of_day_anomalies, fleet.settings).select(
        "site_id", "ts", "mw", *detect.FLAGS
    )


def _flags_by_mode(fleet: Fleet) -> dict[str, DataFrame]:
    """The power-only detectors on every routed site, the weather-aware one where its route allows."""
    from gustguard.plans.models import SiteModels

    models = SiteModels(fleet, power_routes=("HYBRID", "ISOLATED"))
    prod = fleet.production.join(fleet.routes.where(F.col("route").isin("HYBRID", "ISOLATED")), "site_id", "left_semi")
    hybrid = fleet.production.join(fleet.routed("HYBRID"), "site_id", "left_semi")
    return {
        "ISOLATED_ISO_FOREST": detect.detect_isolated(prod, fleet.capacity, models.time_of_day_anomalies, fleet.settings),
        "ISOLATED_STATISTICAL": detect.detect_statistical(prod, fleet.capacity, fleet.settings),
        "HYBRID": detect.detect_hybrid(hybrid, models.hybrid_hourly_frame, fleet.settings),
    }


def site_flag_rates_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    """route, site_id, mode, n_rows, n_macro, n_micro, flagged_pct: all detectors on the same readings.

    Rows with a null site_id pool a route's readings.
    """
    fleet = _fleet(spark, folder)
    return reports.flag_rates(_flags_by_mode(fleet), fleet.routes.select("site_id", "route"))


def detector_fault_recall(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, mode, fault, n_planted, n_found, recall: the share of known faults that each detector finds.

    Faults are written into every series; routes, capacities and weather stay
    as the untouched series gives them.
    """
    from gustguard.plans import recall

    fleet = _fleet(spark, folder)
    detected = fleet.production.join(fleet.routes.where(F.col("route").isin("HYBRID", "ISOLATED")), "site_id", "left_semi")
    planted = materialize(recall.plant_faults(detected, fleet.capacity), "planted-faults")
    altered = _fleet(spark, folder)
    altered.production = planted.select("site_id", "ts", "mw")
    altered.metadata, altered.weather, altered.routes = fleet.metadata, fleet.weather, fleet.routes
    return recall.fault_recall(planted, _flags_by_mode(altered))


# ---- whole-fleet runs and their outputs --------------------------------------------

def run_fleet(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """site_id, ts, mw, mode and the three flags of every detected site.

    Routes each site, runs its detector, and writes under ``output_root`` (or
    a fresh folder under the checkpoint folder): the flagged series, which
    ``read_latest_series`` finds, and in a folder of this run the tables of
    ``ingest_fleet``, ``status`` with every site's route, and ``fleet_summary``.
    A site whose detector fails has no rows; ``status`` holds its error. Returns
    the written series.
    """
    from gustguard.plans import outputs, store

    models = _models(spark, folder)
    fleet = models.fleet
    flags = outputs.fleet_flags(fleet, models)
    failures = materialize(models.failures, "failures")
    store_root = outputs.store_folder(spark, output_root)
    run = outputs.run_folder(spark, store_root, "fleet-run")
    outputs.write_ingested(fleet, run)
    outputs.write_table(fleet.routes.join(failures, "site_id", "left"), f"{run}/status")
    modes = fleet.routes.where("mode is not null").select("site_id", "mode")
    written = store.finish_run(flags, modes, failures, store_root).join(modes, "site_id")
    outputs.write_table(outputs.fleet_summary(written, fleet), f"{run}/fleet_summary")
    return written.select("site_id", "ts", "mw", "mode", *detect.FLAGS)


def read_latest_series(spark: SparkSession, output_root: str) -> DataFrame:
    """Each site's series from the last run under ``output_root`` that finished it, with run_no and mode."""
    from gustguard.plans import store

    return store.latest_series(spark, output_root.rstrip("/"))


def latest_flagged_series(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """site_id, ts, mw, run_no, mode and the three flags that a reader gets after two runs.

    The first run flags all detected sites by statistics, the second the
    weather-aware ones with their own detector.
    """
    from gustguard.plans import outputs, store

    models = _models(spark, folder)
    fleet = models.fleet
    root = outputs.store_folder(spark, output_root)
    detected = fleet.routes.where("mode is not null").select("site_id", F.lit("ISOLATED_STATISTICAL").alias("mode"))
    quick = reports.statistical(fleet).join(detected, "site_id", "left_semi")
    none = detected.limit(0).select("site_id", F.lit("").alias("error"))
    store.finish_run(quick, detected, none, root)
    sites = fleet.routed("HYBRID")
    working = fleet.production.join(sites.join(models.weather_failures, "site_id", "left_anti"), "site_id", "left_semi")
    flags = detect.detect_hybrid(working, models.hybrid_hourly_frame, fleet.settings)
    store.finish_run(flags, sites.withColumn("mode", F.lit("HYBRID")), models.weather_failures, root)
    return store.latest_series(spark, root)


def fleet_weekly_outlier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, week_end, n_flagged of the fleet run's flags, every week of each site's span."""
    from gustguard.plans import outputs

    models = _models(spark, folder)
    return reports.weekly_outlier_counts(outputs.fleet_flags(models.fleet, models))


def fleet_summary(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, year, mode, n_rows, flagged_pct of every detected site in the fleet run."""
    from gustguard.plans import outputs

    models = _models(spark, folder)
    return outputs.fleet_summary(outputs.fleet_flags(models.fleet, models), models.fleet)


def fleet_worst_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, week_end, ts, mw, kind: flagged readings of each detected site's worst week."""
    from gustguard.plans import outputs

    models = _models(spark, folder)
    return outputs.fleet_worst_weeks(outputs.fleet_flags(models.fleet, models))


def ingest_fleet(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """One status row per site; writes normalised production and site weather per site."""
    from gustguard.plans import outputs

    fleet = _fleet(spark, folder)
    root = outputs.run_folder(spark, output_root, "fleet-ingest")
    outputs.write_ingested(fleet, root)
    return outputs.ingest_status(fleet)


def export_flagged_series(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """output_path, site_id, ts, mw and the three statistical flags, as written per site.

    The written table also has ``input_cells``: the name and text of every
    column of the reading's line in the production file.
    """
    from gustguard.plans import outputs

    fleet = _fleet(spark, folder)
    s = fleet.settings
    name = F.element_at(F.split("production_path", "/"), -1)
    out_path = F.concat("site_dir", F.lit("/"), F.regexp_replace(name, r"\.csv$", ""), F.lit(s.output_suffix))
    paths = fleet.production_choice.select("site_id", out_path.alias("output_path"))
    flagged = reports.statistical(fleet).select(*outputs.SERIES_COLUMNS).join(paths, "site_id")
    flagged = flagged.join(shuffled(outputs.input_cells(fleet)), ["site_id", "ts"], "left").select(
        "output_path", *outputs.SERIES_COLUMNS, "input_cells"
    )
    root = outputs.run_folder(spark, output_root, "flagged-export")
    return outputs.write_site_series(flagged, f"{root}/flagged_series").drop("input_cells")


def refresh_fleet(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """site_id, output_path, state, input_modified, output_modified, n_rows, n_flagged.

    Detectors run only for sites whose output is missing or older than its
    inputs, and only their series are written; the others' counts are null, and
    so are those of a site whose detector fails. ``read_latest_series`` then finds
    the new series, and for all other sites those of earlier runs.
    """
    from gustguard.plans import outputs, refresh, store
    from gustguard.plans.models import SiteModels

    fleet = _fleet(spark, folder)
    states = materialize(refresh.output_states(fleet), "output-states")
    due = refresh.only_due(fleet, states)
    models = SiteModels(due)
    modes = due.routes.where("mode is not null").select("site_id", "mode")
    written = store.finish_run(outputs.fleet_flags(due, models), modes, models.failures, outputs.store_folder(spark, output_root))
    counts = written.groupBy("site_id").agg(F.count("*").alias("n_rows"), F.count_if("final_outlier").alias("n_flagged"))
    return states.join(counts, "site_id", "left")


def flag_new_readings(spark: SparkSession, folder: str, model_root: str | None = None, name: str = "last-week") -> DataFrame:
    """site_id, ts, mw and the three flags of each detected site's newest week.

    The site models are fitted on all earlier readings and stored as ``name``
    under ``model_root`` (or a fresh folder); models already stored there are used
    as they are.
    """
    from gustguard.plans import outputs, stored
    from gustguard.session import path_exists

    fleet = _fleet(spark, folder)
    dated = stored.with_cuts(fleet.production)
    path = f"{outputs.store_folder(spark, model_root)}/{name}"
    # The context is written last, so models whose fit was stopped are not taken for whole ones.
    if not path_exists(spark, f"{path}/context/_SUCCESS"):
        stored.store_models(stored.part_of(fleet, dated.where("ts < cut").drop("cut")), path)
    return stored.flag_new(spark, stored.part_of(fleet, dated.where("ts >= cut").drop("cut")), path)


# ---- energy and weather checks ---------------------------------------------------------

def _clean_hours(spark: SparkSession, folder: str) -> tuple[Fleet, DataFrame]:
    from gustguard.plans import energy, outputs

    models = _models(spark, folder)
    flags = outputs.fleet_flags(models.fleet, models)
    return models.fleet, materialize(energy.clean_hourly_production(flags, models.fleet.weather), "clean-hours")


def clean_hourly_production(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, hour_ts, n_rows, n_clean, mw, ws, wd: hourly power without flagged readings."""
    return _clean_hours(spark, folder)[1].select("site_id", "hour_ts", "n_rows", "n_clean", "mw", "ws", "wd")


def site_power_curves(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, ws_bin, hours, mw_mean, mw_std: typical output at each wind speed."""
    from gustguard.plans import energy

    return energy.site_power_curves(_clean_hours(spark, folder)[1])


def repaired_monthly_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly energy per site, with bad and missing hours filled from the site's power curve."""
    from gustguard.plans import energy

    fleet, clean = _clean_hours(spark, folder)
    return energy.repaired_monthly_energy(clean, fleet.weather, energy.site_power_curves(clean))


def stored_weather_check(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, n_stored, n_pairs, ws_bias, ws_rmse, wd_diff of located sites with stored weather."""
    from gustguard.plans import energy

    fleet = _fleet(spark, folder)
    located = fleet.metadata.where("lat is not null and lon is not null").select("site_id")
    return energy.stored_weather_check(fleet.stored_weather.join(located, "site_id", "left_semi"), fleet.forecast_at_stored)


def production_loss_events(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, start_ts, end_ts, hours, ws_mean, expected_energy, lost_energy of each spell of low output."""
    from gustguard.plans import performance

    return performance.production_loss_events(materialize(_fleet(spark, folder).hourly_weather, "hours"))


def forecast_site_power(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, hour_ts, ws, wd, mw, predicted_mw from each site's last week on."""
    from gustguard.plans import performance

    fleet = _fleet(spark, folder)
    return performance.forecast_site_power(fleet.profile, materialize(fleet.hourly_weather, "hours"), fleet.hourly, fleet.weather)


def production_clock_check(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, month, best_shift, n_pairs, correlation, correlation_unshifted."""
    from gustguard.plans import performance

    fleet = _fleet(spark, folder)
    return performance.production_clock_check(fleet.hourly, fleet.weather)


# ---- streaming -----------------------------------------------------------------------

def _stream_root(spark: SparkSession, output_root: str | None, name: str) -> str:
    """A stream resumes in the folder that the caller names, so that one stays as it is."""
    from gustguard.session import scratch_path

    return scratch_path(spark, name) if output_root is None else output_root.rstrip("/")


def _follow(spark: SparkSession, folder: str, output_root: str | None, *keep: str):
    from gustguard.streaming.production import follow_production

    return follow_production(spark, folder, _stream_root(spark, output_root, "stream-production"), keep)


def stream_normalize_production(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """site_id, ts, mw, line_no, each batch of lines changing only the months it has readings of."""
    return _follow(spark, folder, output_root).latest("readings").select("site_id", "ts", "mw", "line_no")


def stream_production_quarantine(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """site_id, path, line_no, raw_time, reason: lines with unreadable times, added with each batch."""
    return _follow(spark, folder, output_root).all_rows("quarantine").select("site_id", "path", "line_no", "raw_time", "reason")


def stream_hourly_means(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """site_id, hour_ts, mw, n_rows, n_values, revised for the months that a batch changes."""
    return _follow(spark, folder, output_root, "hours").latest("hours").select("site_id", "hour_ts", "mw", "n_rows", "n_values")


def stream_detect_statistical(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Statistical flags of every reading, revised where a batch's readings change the rolling frames."""
    return _follow(spark, folder, output_root, "flags").latest("flags").select("site_id", "ts", "mw", *detect.FLAGS)


def stream_build_site_weather(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """site_id, ts, ws, wd, grid_lat, grid_lon, point_idx, source_file from forecasts read as a stream."""
    from gustguard.streaming import weather as SW

    root = _stream_root(spark, output_root, "stream-weather")
    SW.land_site_weather(spark, folder, root)
    return SW.current_site_weather(spark, root)
