"""Clean hours, power curves, monthly energy, weather checks, planted faults and grids on small written inputs."""

from datetime import datetime, timedelta

import pytest
from gustguard.settings import DEFAULT
from gustguard.sources import forecast

FLAGS = "site_id string, ts timestamp_ntz, mw double, final_outlier boolean"
WEATHER = "site_id string, ts timestamp_ntz, ws double, wd double"


def test_grids_with_and_without_stored_wind(spark):
    place = {"lat": [[1.0, 1.0], [2.0, 2.0]], "long": [[5.0, 6.0], [5.0, 6.0]]}
    wind = {"Uwind": [[0.0, 3.0], [0.0, -1.0]], "Vwind": [[-2.0, 4.0], [2.0, 0.0]]}
    stored = {"WS": [[9.0, 8.0], [7.0, 6.0]], "WD": [[1.0, 2.0], [3.0, 4.0]]}
    rows = [("ecmwf_a", "0101230000", place | wind), ("ecmwf_b", "0101230100", place | stored)]
    snapshots = spark.createDataFrame(rows, "source_file string, time_key string, fields map<string,array<array<double>>>")
    valid = forecast.forecast_snapshots(forecast.checked_snapshots(snapshots, DEFAULT))
    got = {(r.source_file, r.point_idx): (r.grid_lat, r.grid_lon, r.ws, round(r.wd, 3)) for r in forecast.flatten_forecast_grid(valid).collect()}
    assert got == {
        ("ecmwf_a", 0): (1.0, 5.0, 2.0, 0.0), ("ecmwf_a", 1): (1.0, 6.0, 5.0, 216.87), ("ecmwf_a", 2): (2.0, 5.0, 2.0, 180.0), ("ecmwf_a", 3): (2.0, 6.0, 1.0, 90.0),
        ("ecmwf_b", 0): (1.0, 5.0, 9.0, 1.0), ("ecmwf_b", 1): (1.0, 6.0, 8.0, 2.0), ("ecmwf_b", 2): (2.0, 5.0, 7.0, 3.0), ("ecmwf_b", 3): (2.0, 6.0, 6.0, 4.0),
    }
