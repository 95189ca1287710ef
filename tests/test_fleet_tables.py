"""Each step from raw lines to routes and reports, on a small fleet whose files are made up for the test."""

from datetime import datetime

import pytest

from gustguard.plans import detect, outputs, reports
from gustguard.plans.fleet import Fleet
from gustguard.plans.weather import derived_weather_variables
from gustguard.settings import DEFAULT
from gustguard.sources.production import keep_first_line

ROOT = "/data/sites"
SETTINGS = DEFAULT.with_(min_overlap=2, min_complete_hours=4, min_forest_rows=11)


def at(hour: int, minute: int = 0, day: int = 1, year: int = 2023) -> datetime:
    return datetime(year, 1, day, hour, minute)


def half_hours(year: int, hours: int) -> list[str]:
    return [f"{year}-01-01 {h:02}:{m:02}:00,{h + m / 30}" for h in range(hours) for m in (0, 30)]


def weather_rows(year: int, hours: int) -> list[str]:
    return ["time,WS,WD", *(f"{year}-01-01 {h:02}:00:00,8.0,90.0" for h in range(hours))]


FILES = {
    # Complete but for the wind of its last hour, with a repeated time and an unreadable one.
    "windy/b.csv": ["TIME,Power [MW]", *half_hours(2023, 6), "2023-01-01 00:00:00,99", "yesterday,5"],
    "windy/timeseries_weather.csv": [*weather_rows(2023, 5), "2023-01-01 05:00:00,,90.0"],
    "windy/c.csv": ["TIME,MW"],
    "brief/a.csv": ["Power [MW],TIME", *(",".join(reversed(row.split(","))) for row in half_hours(2023, 3))],
    "brief/timeseries_weather.csv": weather_rows(2023, 3),
    "old/a.csv": ["TIME,note,MW", *(row.replace(",", ",x,") for row in half_hours(2022, 6))],
    "old/timeseries_weather.csv": weather_rows(2022, 6),
    "gridded/a.csv": ["TIME,MW", *half_hours(2023, 2)],
    "unmetered/a.csv": ["TIME,wind", "2023-01-01 00:00:00,1"],
    "blank/a.csv": [],
    "bare/notes.txt": ["x"],
}
RECORDS = {
    "windy": '{"rated": 20, "lat": 1.0, "long": 5.0}',
    "brief": '{"rated": 5} trailing',
    "old": '{"info": [{"CAPACITY [MW]": 7, "GPS Lat": 2.0, "GPS Lon": 6.0}], "lat": 9.0, "long": 9.0}',
    "gridded": '{"new_rated": 0, "rated": 5, "lat": 1.1, "long": 5.9}',
    "bare": '{"capacity": 0}',
}


@pytest.fixture(scope="module")
def fleet(spark):
    listing = [(f"{ROOT}/{name}", datetime(2024, 1, 1)) for name in FILES] + [(f"{ROOT}/{s}/park_info.json", datetime(2024, 1, 1)) for s in RECORDS]
    lines = [(f"{ROOT}/{name}", i, line) for name, content in FILES.items() for i, line in enumerate(content)]
    place = {"lat": [[1.0, 1.0], [2.0, 2.0]], "long": [[5.0, 6.0], [5.0, 6.0]]}
    wind = lambda speed: place | {"WS": [[0.0, speed], [0.0, 0.0]], "WD": [[0.0, 45.0], [0.0, 0.0]]}
    snapshots = [
        ("ecmwf_b", "0101230000", wind(4.0)), ("ecmwf_a", "0101230000", wind(3.0)), ("ecmwf_b", "0101230100", wind(5.0)),
        ("ecmwf_b", "not a time", wind(6.0)), ("other_a", "0101230000", wind(7.0)),
    ]
    return Fleet(spark, "", SETTINGS, tables={
        "folder_listing": spark.createDataFrame(listing, "path string, modified timestamp_ntz"),
        "csv_lines": spark.createDataFrame(lines, "path string, line_no long, line string"),
        "park_info_json": spark.createDataFrame([(f"{ROOT}/{s}/park_info.json", body) for s, body in RECORDS.items()], "path string, body string"),
        "nwp_snapshots": spark.createDataFrame(snapshots, "source_file string, time_key string, fields map<string,array<array<double>>>"),
    })


def by_site(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select("site_id", *columns).collect()}


def test_columns_come_from_each_files_own_header(fleet):
    assert by_site(fleet.layouts, "time_column", "power_column", "n_columns") == {
        "windy": ("TIME", "Power [MW]", 2), "brief": ("TIME", "Power [MW]", 2), "old": ("TIME", "MW", 3),
        "gridded": ("TIME", "MW", 2), "unmetered": ("TIME", None, 2), "blank": (None, None, 0),
    }


def test_first_line_of_a_time_wins_and_bad_times_are_set_aside(fleet):
    windy = {r.ts: (r.mw, r.line_no) for r in fleet.production.where("site_id = 'windy'").collect()}
    assert len(windy) == 12 and windy[at(0)] == (0.0, 1) and windy[at(5, 30)] == (6.0, 12)
    assert [tuple(r) for r in fleet.quarantine.collect()] == [("windy", f"{ROOT}/windy/b.csv", 14, "yesterday", "BAD_TIME")]
    assert by_site(fleet.duplicates, "n_lines", "n_readings", "n_dropped", "n_conflicting")["windy"] == (13, 12, 1, 1)


def test_capacity_and_coordinates(fleet):
    assert by_site(fleet.metadata, "has_record", "capacity_mw", "lat", "lon") == {
        "windy": (True, 20.0, 1.0, 5.0), "brief": (False, 10.0, None, None), "old": (True, 7.0, 2.0, 6.0),
        "gridded": (True, 5.0, 1.1, 5.9), "bare": (True, 10.0, None, None),
        "unmetered": (False, 10.0, None, None), "blank": (False, 10.0, None, None),
    }
    assert by_site(fleet.provenance, "capacity_source", "coord_source", "info_disagrees")["old"] == ("info", "info", True)


def test_forecast_fills_in_for_missing_weather_files(fleet):
    assert by_site(fleet.sites_needing_weather) == {"gridded": ()}
    derived = fleet.derived_weather.select("ts", "ws", "wd", "point_idx", "source_file").orderBy("ts")
    assert [tuple(r) for r in derived.collect()] == [(at(0), 3.0, 45.0, 1, "ecmwf_a"), (at(1), 5.0, 45.0, 1, "ecmwf_b")]
    fields = derived_weather_variables(fleet.sites_needing_weather, fleet.valid_snapshots).where("variable in ('WS', 'long')")
    assert sorted(tuple(r) for r in fields.collect()) == [
        ("gridded", at(0), "WS", 3.0), ("gridded", at(0), "long", 6.0), ("gridded", at(1), "WS", 5.0), ("gridded", at(1), "long", 6.0)
    ]
    assert by_site(fleet.weather.select("site_id", "source").distinct(), "source") == {
        "windy": ("STORED",), "brief": ("STORED",), "old": ("STORED",), "gridded": ("DERIVED",)
    }


def test_hours_pair_with_weather_stamped_at_their_start(fleet):
    hours = {r.hour_ts: (r.mw, r.ws, r.wd) for r in fleet.hourly_weather.where("site_id = 'windy'").collect()}
    assert hours == {at(h): (h + 0.5, 8.0, 90.0) for h in range(5)}
    assert by_site(fleet.overlap, "n_overlap") == {"windy": (6,), "brief": (3,), "old": (6,), "gridded": (2,)}
    assert by_site(fleet.sample_gate, "complete_hours", "hybrid_ok", "valid_rows", "forest_ok") == {
        "windy": (5, True, 12, True), "brief": (3, False, 6, False), "old": (6, True, 12, True), "gridded": (2, False, 4, False)
    }


def test_counts_of_sites_are_stored_once(fleet):
    for table, name in ((fleet.profile, "profile"), (fleet.sample_gate, "sample-gate")):
        files = table.inputFiles()
        assert files and all(f"/{name}-" in f for f in files)


def test_first_matching_rule_routes_a_site(fleet):
    assert by_site(fleet.routes, "route", "mode", "year") == {
        "windy": ("HYBRID", "HYBRID", 2023),
        "brief": ("ERROR_NO_DATA", None, 2023),
        "old": ("ISOLATED", "ISOLATED_ISO_FOREST", 2022),
        "gridded": ("ISOLATED", "ISOLATED_ISO_FOREST", 2023),
        "unmetered": ("NO_POWER_COLUMN", None, None),
        "blank": ("EMPTY", None, None),
        "bare": ("NO_PRODUCTION", None, None),
    }
    assert by_site(reports.output_labels(fleet), "output_name", "output_path")["windy"] == ("b_CLEANED.csv", f"{ROOT}/windy/b_CLEANED.csv")


def test_ingest_status_names_every_site(fleet):
    assert by_site(outputs.ingest_status(fleet), "status", "n_rows", "n_rejected", "weather_source", "n_weather_rows") == {
        "windy": ("LOADED", 12, 1, "STORED", 6), "brief": ("LOADED", 6, 0, "STORED", 3), "old": ("LOADED", 12, 0, "STORED", 6),
        "gridded": ("LOADED", 4, 0, "DERIVED", 2), "unmetered": ("NO_POWER_COLUMN", 0, 0, "NONE", 0),
        "blank": ("EMPTY", 0, 0, "NONE", 0), "bare": ("NO_PRODUCTION", 0, 0, "NONE", 0),
    }


def test_high_output_vetoes_the_forest_but_no_rule(spark):
    hours = [(0, -0.1, 9.0), (1, -0.2, 9.0), (2, 0.6, 3.4), (3, 0.6, 3.5), (4, 3.0, 9.0), (5, 3.1, 9.0), (6, 3.1, 1.0)]
    weather = spark.createDataFrame([("a", at(h), mw, ws, 0.0) for h, mw, ws in hours], "site_id string, hour_ts timestamp_ntz, mw double, ws double, wd double")
    rules = detect.hybrid_rule_flags(weather, spark.createDataFrame([("a", 10.0)], "site_id string, capacity_mw double"), DEFAULT)
    got = {r.hour_ts.hour: (r.is_negative, r.is_no_wind, r.is_high_output) for r in rules.collect()}
    no, yes = False, True
    assert got == {0: (no, no, no), 1: (yes, no, no), 2: (no, yes, no), 3: (no, no, no), 4: (no, no, no), 5: (no, no, yes), 6: (no, yes, yes)}
    odd = spark.createDataFrame([("a", at(h), True) for h in (4, 5, 6)], "site_id string, hour_ts timestamp_ntz, is_anomaly boolean")
    macro = {r.hour_ts.hour for r in detect.hybrid_macro(rules, odd).where("is_macro_outlier").collect()}
    assert macro == {1, 2, 4, 6}


def test_weeks_end_on_sunday_and_empty_ones_count(spark):
    rows = [(at(12, day=3), True, False), (at(13, day=8), False, True), (at(0, day=9), False, False), (at(0, day=23), True, False)]
    flagged = spark.createDataFrame(
        [("a", ts, 1.0, macro, micro, macro or micro) for ts, macro, micro in rows],
        "site_id string, ts timestamp_ntz, mw double, is_macro_outlier boolean, is_micro_outlier boolean, final_outlier boolean",
    )
    weekly = reports.weekly_outlier_counts(flagged)
    assert {r.week_end: r.n_flagged for r in weekly.collect()} == {at(0, day=8): 2, at(0, day=15): 0, at(0, day=22): 0, at(0, day=29): 1}
    assert by_site(reports.worst_week(weekly), "week_end", "n_flagged") == {"a": (at(0, day=8), 2)}
    days = lambda settings: sorted(r.ts.day for r in reports.worst_week_slice(flagged, settings).collect())
    assert days(DEFAULT) == [3] and days(DEFAULT.with_(aligned_worst_week=True)) == [3, 8]
    assert {r.ts.day: r.kind for r in reports.flagged_points(flagged).collect()} == {3: "macro", 8: "micro", 23: "macro"}
    assert by_site(reports.outlier_rate(flagged), "n_rows", "flagged_pct") == {"a": (4, 75.0)}


def test_a_second_run_writes_the_same_rows_beside_the_first(spark, fleet, tmp_path):
    written = []
    for _ in range(2):
        folder = outputs.run_folder(spark, str(tmp_path), "series")
        written.append(outputs.write_site_series(fleet.production, f"{folder}/production"))
    assert len(list(tmp_path.iterdir())) == 2
    assert written[0].exceptAll(written[1]).count() == 0 and written[0].count() == fleet.production.count()


FLAGGED = "site_id string, ts timestamp_ntz, mw double, is_macro_outlier boolean, is_micro_outlier boolean, final_outlier boolean"


def test_output_keeps_the_texts_of_each_readings_line(fleet):
    cells = {(r.site_id, r.ts): [tuple(c) for c in r.input_cells] for r in outputs.input_cells(fleet).collect()}
    assert len(cells) == fleet.production.count()
    # The first line of a repeated time counts, and columns keep their file's names and order.
    assert cells["windy", at(0)] == [("TIME", "2023-01-01 00:00:00"), ("Power [MW]", "0.0")]
    assert cells["old", at(1, year=2022)] == [("TIME", "2022-01-01 01:00:00"), ("note", "x"), ("MW", "1.0")]


def test_summary_and_rates_count_each_site_and_route(spark, fleet):
    no, yes = False, True
    rows = [("windy", at(h), 1.0, h == 0, h == 1, h < 2) for h in range(4)] + [("old", at(h), None, no, no, no) for h in range(3)] + [("gridded", at(0), 1.0, yes, no, yes)]
    flags = spark.createDataFrame(rows, FLAGGED)
    summary = by_site(outputs.fleet_summary(flags, fleet), "year", "mode", "n_rows", "flagged_pct")
    assert summary == {"windy": (2023, "HYBRID", 4, 50.0), "old": (2022, "ISOLATED_ISO_FOREST", 3, 0.0), "gridded": (2023, "ISOLATED_ISO_FOREST", 1, 100.0)}
    rates = reports.flag_rates({"M": flags, "N": flags.where("site_id = 'windy'")}, fleet.routes.select("site_id", "route"))
    assert {(r.route, r.site_id, r["mode"]): (r.n_rows, r.n_macro, r.n_micro, r.flagged_pct) for r in rates.collect()} == {
        ("HYBRID", "windy", "M"): (4, 1, 1, 50.0), ("HYBRID", "windy", "N"): (4, 1, 1, 50.0), ("HYBRID", None, "M"): (4, 1, 1, 50.0),
        ("HYBRID", None, "N"): (4, 1, 1, 50.0), ("ISOLATED", "old", "M"): (3, 0, 0, 0.0), ("ISOLATED", "gridded", "M"): (1, 1, 0, 100.0),
        ("ISOLATED", None, "M"): (4, 1, 0, 25.0),
    }
    points = outputs.fleet_worst_weeks(flags).select("site_id", "week_end", "ts", "kind").collect()
    # The first of January is a Sunday, and a week's slice ends when its Sunday starts.
    assert sorted(tuple(r) for r in points) == [("gridded", at(0), at(0), "macro"), ("windy", at(0), at(0), "macro")]
    later = spark.createDataFrame([("windy", at(5, day=3), 1.0, yes, no, yes), ("windy", at(6, day=4), 1.0, no, yes, yes)], FLAGGED)
    points = outputs.fleet_worst_weeks(later).select("site_id", "week_end", "ts", "kind").collect()
    assert sorted(tuple(r) for r in points) == [("windy", at(0, day=8), at(5, day=3), "macro"), ("windy", at(0, day=8), at(6, day=4), "micro")]


def test_weather_coverage_and_hourly_rules(fleet):
    cover = by_site(reports.site_weather_coverage(fleet), "source", "n_rows", "first_ts", "last_ts", "n_null_ws", "n_overlap", "complete_hours")
    assert cover["windy"] == ("STORED", 6, at(0), at(5), 1, 6, 5) and cover["gridded"] == ("DERIVED", 2, at(0), at(1), 0, 2, 2)
    hours = by_site(reports.hybrid_hour_breakdown(reports.hybrid_rules(fleet)), "hours", "n_negative", "n_no_wind", "n_high_output", "n_rule_hours")
    assert hours == {"windy": (5, 0, 0, 0, 0)}


def test_frozen_runs_and_rule_counts_of_a_stuck_sensor(spark):
    """150 readings stick at 5 from the 100th on, but for one far above capacity, which doesn't end the run."""
    value = lambda i: 99.0 if i == 180 else None if i == 20 else 5.0 if i >= 100 else 5.5 + i % 3
    rows = [("a", at(i // 60, i % 60), value(i)) for i in range(250)]
    production = spark.createDataFrame(rows, "site_id string, ts timestamp_ntz, mw double")
    stats = detect.detect_statistical(production, spark.createDataFrame([("a", 10.0)], "site_id string, capacity_mw double"), DEFAULT, keep_stats=True)
    # The trailing frame of 60 rows holds equal values first at the 159th reading.
    assert [tuple(r) for r in reports.frozen_sensor_runs(stats).collect()] == [("a", at(2, 39), at(4, 9), 90, 5.0)]
    assert by_site(reports.statistical_flag_breakdown(stats), "n_rows", "n_null", "n_negative", "n_over_capacity", "n_frozen", "n_final") == {"a": (250, 1, 0, 1, 90, 91)}


def test_readings_of_an_hour_stay_together(spark):
    # Made-up lines: two days of minutes, some sent twice, and some without a readable time.
    lines = spark.range(3_000).selectExpr(
        "if(id % 2 = 0, 'a', 'b') as site_id", "id as line_no", "id * 1D as mw",
        "if(id % 100 = 99, null, timestamp_ntz'2023-01-01' + make_dt_interval(0, 0, cast(id % 2880 as int))) as ts",
    )
    adaptive = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(adaptive, "false")
    try:
        kept = keep_first_line(lines, ["mw"]).selectExpr("*", "spark_partition_id() as part").toPandas()
    finally:
        spark.conf.unset(adaptive)
    assert sorted(kept.line_no) == [i for i in range(2_880) if i % 100 != 99] + [i for i in range(2_880, 3_000) if i % 100 != 99 and (i - 2_880) % 100 == 99]
    assert (kept.mw == kept.line_no).all()
    assert kept.part.nunique() > 1
    assert kept.groupby(["site_id", kept.ts.dt.floor("h")]).part.nunique().max() == 1
