"""Loss events, power predictions and clock errors against plain Python on small hours made up for the test."""

import random
import statistics
from datetime import date, datetime, timedelta

import pytest

from gustguard.plans import performance

HOURS = "site_id string, hour_ts timestamp_ntz, mw double, ws double, wd double"
WEATHER = "site_id string, ts timestamp_ntz, ws double, wd double"
START = datetime(2023, 1, 20)


def _output(ws):
    return max(0.0, min(10.0, (ws - 3) * 1.2))


@pytest.fixture(scope="module")
def hours():
    rng = random.Random(3)
    rows = []
    for site in "ab":
        ws = 7.0
        for i in range(24 * 30):
            ws = min(14.0, max(0.0, ws + rng.uniform(-1.5, 1.5)))
            mw = 0.1 if rng.random() < 0.1 or 100 <= i < 112 else _output(ws)
            # Every 50th hour is missing.
            if i % 50:
                rows.append((site, START + timedelta(hours=i), mw, round(ws, 3), 10.0))
    return rows


def _events(rows):
    bins = {}
    for site, _, mw, ws, _ in rows:
        bins.setdefault((site, int(ws * 2)), []).append(mw)
    events, last = [], None
    for site, ts, mw, ws, _ in sorted(rows):
        expected = statistics.median(bins[site, int(ws * 2)])
        if not (ws >= 3.5 and expected > 0 and mw < expected / 2 - 1e-6):
            continue
        if last != (site, ts - timedelta(hours=1)):
            events.append([site, ts, ts, 0, 0.0, 0.0, 0.0])
        event, last = events[-1], (site, ts)
        event[2] = ts
        for at, value in enumerate((1, ws, expected, expected - mw), 3):
            event[at] += value
    return [(e[0], e[1], e[2], e[3], e[4] / e[3], e[5], e[6]) for e in events]


def test_loss_events_match_a_plain_loop(spark, hours):
    got = sorted(map(tuple, performance.production_loss_events(spark.createDataFrame(hours, HOURS)).collect()))
    want = _events(hours)
    assert max(e[3] for e in want) >= 5 and len(want) > 20
    assert [g[:4] for g in got] == [w[:4] for w in want]
    assert [x for g in got for x in g[4:]] == pytest.approx([x for w in want for x in w[4:]])


def _tables(spark, rows):
    table = spark.createDataFrame(rows, HOURS).cache()
    profile = table.groupBy("site_id").agg({"hour_ts": "max"}).toDF("site_id", "last_ts")
    return profile, table, table.select("site_id", "hour_ts", "mw"), table.selectExpr("site_id", "hour_ts ts", "ws", "wd")


def test_predictions_follow_wind_and_never_the_last_week(spark, hours):
    hours = hours + [("few", START + timedelta(hours=i), 1.0, 5.0, 1.0) for i in range(200)]
    got = performance.forecast_site_power(*_tables(spark, hours)).collect()
    last = max(h[1] for h in hours)
    cut = last - timedelta(days=7)
    assert {(r.site_id, r.hour_ts) for r in got} == {(h[0], h[1]) for h in hours if h[0] != "few" and h[1] >= cut}
    for site in "ab":
        mean = statistics.mean(h[2] for h in hours if h[0] == site and h[1] < cut)
        own = [r for r in got if r.site_id == site]
        assert sum(abs(r.mw - r.predicted_mw) for r in own) < 0.5 * sum(abs(r.mw - mean) for r in own)
    # Other readings from the cut on change no prediction.
    changed = [(s, t, 77.0 if t >= cut else mw, ws, wd) for s, t, mw, ws, wd in hours if s != "few"]
    again = performance.forecast_site_power(*_tables(spark, changed)).collect()
    assert {(r.site_id, r.hour_ts, r.predicted_mw) for r in again} == {(r.site_id, r.hour_ts, r.predicted_mw) for r in got}


@pytest.mark.parametrize("shift", [0, 5, -12])
def test_clock_shifts_are_found(spark, hours, shift):
    power = [(s, ts - timedelta(hours=shift), _output(ws)) for s, ts, _, ws, _ in hours if s == "a"]
    weather = [(s, ts, ws, wd) for s, ts, _, ws, wd in hours]
    got = performance.production_clock_check(
        spark.createDataFrame(power, "site_id string, hour_ts timestamp_ntz, mw double"), spark.createDataFrame(weather, WEATHER)
    ).collect()
    wind = {ts: ws for s, ts, ws, _ in weather if s == "a"}
    assert {r.month for r in got} == {date(2023, 1, 1), date(2023, 2, 1)}
    for row in got:
        month = [(mw, ts) for _, ts, mw in power if ts.month == row.month.month]
        pairs = lambda k: [(mw, wind[ts + timedelta(hours=k)]) for mw, ts in month if ts + timedelta(hours=k) in wind]
        assert (row.best_shift, row.n_pairs) == (shift, len(pairs(shift)))
        assert row.correlation == pytest.approx(statistics.correlation(*zip(*pairs(shift))))
        assert row.correlation_unshifted == pytest.approx(statistics.correlation(*zip(*pairs(0))))


def test_clock_check_prefers_the_smaller_then_the_negative_shift(spark):
    # Power and wind repeat every four hours, so shifts of -2 and 2 fit equally well.
    at = [START + timedelta(hours=i) for i in range(100)]
    power = [("a", ts, float((i + 2) % 4 == 0)) for i, ts in enumerate(at)]
    weather = [("a", ts, float(i % 4 == 0), 0.0) for i, ts in enumerate(at)]
    # A site that stands still has no shift that counts.
    power, weather = power[12:88] + [("still", ts, 0.0) for ts in at], weather + [("still", ts, 5.0, 0.0) for ts in at]
    got = performance.production_clock_check(
        spark.createDataFrame(power, "site_id string, hour_ts timestamp_ntz, mw double"), spark.createDataFrame(weather, WEATHER)
    ).collect()
    assert [(r.best_shift, r.n_pairs) for r in got] == [(-2, 76)]


def test_tables_without_rows(spark, hours):
    profile, complete, hourly, weather = (t.limit(0) for t in _tables(spark, hours[:5]))
    assert performance.production_loss_events(complete).collect() == []
    assert performance.forecast_site_power(profile, complete, hourly, weather).collect() == []
    assert performance.production_clock_check(hourly, weather).collect() == []
