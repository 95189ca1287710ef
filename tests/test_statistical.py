"""The statistical detector against a direct pandas evaluation of its rules."""

import datetime as dt

import numpy as np
import pandas as pd

from gustguard.plans import detect
from gustguard.settings import DEFAULT

SETTINGS = DEFAULT.with_(rolling_block_rows=100)


def _series(rng, site, n, capacity_hits=True):
    start = dt.datetime(2023, 1, 1)
    rows = []
    for i in range(n):
        ts = start + dt.timedelta(minutes=10 * i + (600 if i > n // 2 else 0))
        mw = float(rng.normal(5, 1))
        if i in (400, 401, 610):
            mw = None
        elif i % 97 == 0:
            mw = 30.0
        elif capacity_hits and i % 53 == 0:
            mw = 500.0
        elif i % 71 == 0:
            mw = -3.0
        elif 150 <= i < 240:
            mw = 2.0
        rows.append((site, ts, mw))
    return rows


def _brute_force(pdf, capacity, sigma, s):
    out = []
    for site, g in pdf.groupby("site_id"):
        g = g.sort_values("ts").reset_index(drop=True)
        cap = capacity[site]
        macro = ((g.mw < s.negative_mw) | (g.mw > s.over_capacity_factor * cap)).fillna(False)
        clean = g[~macro].reset_index()
        x = clean.mw.to_numpy(dtype=float)
        n = len(x)
        micro = np.zeros(n, dtype=bool)
        for i in range(n):
            lo, hi = i - 30, i + 29
            env = False
            if lo >= 0 and hi < n and not np.isnan(x[lo:hi + 1]).any():
                w = x[lo:hi + 1]
                m, sd = w.mean(), w.std(ddof=1)
                if not np.isnan(x[i]):
                    env = (x[i] > m + sigma * (sd + s.buffer_mw)) or (x[i] < m - sigma * (sd + s.buffer_mw))
            frozen = False
            if i - 59 >= 0 and not np.isnan(x[i - 59:i + 1]).any():
                sd = x[i - 59:i + 1].std(ddof=1)
                frozen = sd < s.frozen_std and x[i] > s.frozen_floor_mw
            micro[i] = env or frozen
        g["is_macro_outlier"] = macro.to_numpy()
        g["is_micro_outlier"] = False
        g.loc[clean["index"].to_numpy(), "is_micro_outlier"] = micro
        out.append(g)
    res = pd.concat(out)
    res["final_outlier"] = res.is_macro_outlier | res.is_micro_outlier
    return res


def test_statistical_detector_matches_direct_evaluation(spark):
    rng = np.random.default_rng(7)
    rows = _series(rng, "big", 700) + _series(rng, "small", 120, capacity_hits=False) + _series(rng, "tiny", 20)
    prod = spark.createDataFrame(rows, "site_id string, ts timestamp_ntz, mw double")
    capacity = spark.createDataFrame([("big", 100.0), ("small", 100.0), ("tiny", 100.0)], "site_id string, capacity_mw double")
    got = detect.detect_statistical(prod, capacity, SETTINGS).toPandas()
    pdf = pd.DataFrame(rows, columns=["site_id", "ts", "mw"])
    want = _brute_force(pdf, {"big": 100.0, "small": 100.0, "tiny": 100.0}, SETTINGS.sigma_statistical, SETTINGS)
    key = ["site_id", "ts"]
    merged = want.merge(got, on=key, suffixes=("_want", "_got"))
    assert len(merged) == len(want) == len(got)
    for flag in ("is_macro_outlier", "is_micro_outlier", "final_outlier"):
        assert (merged[f"{flag}_want"] == merged[f"{flag}_got"]).all(), flag
    assert got[["is_macro_outlier", "is_micro_outlier", "final_outlier"]].notna().all().all()
    assert not (got.is_macro_outlier & got.is_micro_outlier).any()
    assert merged.is_micro_outlier_want.any() and merged.is_macro_outlier_want.any()


def test_block_size_does_not_change_flags(spark):
    rng = np.random.default_rng(11)
    rows = _series(rng, "a", 500)
    prod = spark.createDataFrame(rows, "site_id string, ts timestamp_ntz, mw double")
    capacity = spark.createDataFrame([("a", 100.0)], "site_id string, capacity_mw double")
    small = detect.detect_statistical(prod, capacity, DEFAULT.with_(rolling_block_rows=90)).orderBy("ts").toPandas()
    large = detect.detect_statistical(prod, capacity, DEFAULT).orderBy("ts").toPandas()
    pd.testing.assert_frame_equal(small, large)
