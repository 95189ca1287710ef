"""Nearest grid points and isolation forests against direct evaluations."""

import numpy as np
import pandas as pd

from gustguard.operators import forest
from gustguard.operators.nearest import nearest_points
from gustguard.plans import detect


def test_nearest_points_match_brute_force(spark):
    rng = np.random.default_rng(5)
    lat_axis = np.arange(40.0, 45.0, 0.25)
    lon_axis = np.arange(-5.0, 2.0, 0.25)
    lat_grid, lon_grid = np.meshgrid(lat_axis, lon_axis, indexing="ij")
    lat_flat, lon_flat = lat_grid.ravel().tolist(), lon_grid.ravel().tolist()
    lat_flat[3] = None  # a missing coordinate is skipped
    layouts = spark.createDataFrame(
        [("L1", lat_flat, lon_flat)], "layout_id string, lat_flat array<double>, lon_flat array<double>"
    )
    sites = [(f"s{i}", float(rng.uniform(38, 47)), float(rng.uniform(-8, 5))) for i in range(40)]
    sites.append(("on_point", 41.0, -1.0))
    sites.append(("tie", 41.125, -1.0))  # equidistant from two points: the smaller index wins
    got = nearest_points(spark.createDataFrame(sites, "site_id string, lat double, lon double"), layouts).toPandas()
    lat = np.array([np.nan if v is None else v for v in lat_flat])
    lon = np.array(lon_flat)
    for site_id, slat, slon in sites:
        d = np.sqrt((lat - slat) ** 2 + (lon - slon) ** 2)
        d[np.isnan(d)] = np.inf
        want = int(np.argmin(d))
        row = got[got.site_id == site_id].iloc[0]
        assert int(row.point_idx) == want, site_id
        assert abs(row.distance - d[want]) < 1e-12


def test_quantile_threshold_is_exact(spark):
    rng = np.random.default_rng(9)
    rows = [("a", int(i), float(v)) for i, v in enumerate(rng.uniform(0.3, 0.8, 1001))]
    rows += [("b", int(i), float(v)) for i, v in enumerate(rng.beta(2, 5, 37))]
    rows += [("c", 0, 0.5)]
    df = spark.createDataFrame(rows, "group_key string, i long, score double")
    got = {r.group_key: r.threshold for r in forest.quantile_threshold(df, 0.96).collect()}
    pdf = pd.DataFrame(rows, columns=["group_key", "i", "score"])
    for key, g in pdf.groupby("group_key"):
        assert abs(got[key] - float(np.quantile(g.score, 0.96))) < 1e-12, key


def test_only_scores_near_the_quantile_are_put_in_order(spark):
    scored = spark.range(50_000).selectExpr("'a' as group_key", "0.3 + id / 100000D as score")
    assert scored.count() > 500 * forest.scores_near_quantile(scored, 0.96).count() > 0
    assert abs(forest.quantile_threshold(scored, 0.96).first().threshold - (0.3 + 0.96 * 49_999 / 100_000)) < 1e-12


def test_forest_is_deterministic_and_flags_the_share(spark):
    rng = np.random.default_rng(1)
    normal = [("s", int(i), float(x), float(y)) for i, (x, y) in enumerate(rng.normal(0, 1, (2000, 2)))]
    far = [("s", 10_000 + i, 8.0 + i, -8.0) for i in range(20)]
    # An infinite reading of one site takes no part in its fit; very large ones do. Neither touches the other site.
    wild = {3: float("inf"), 4: 1.7e308, 5: -1.7e308}
    broken = [("t", int(i), float(x), wild.get(i, 0.5)) for i, x in enumerate(rng.normal(0, 1, 200))]
    df = spark.createDataFrame(normal + far + broken, "site string, i long, x double, y double")
    columns = dict(group="site", row_key=["i"], feature_cols=["x", "y"])

    def run(rows):
        nodes = forest.fit_forest(rows, **columns, trees=50, max_samples=256, seed=3)
        labels = forest.label_anomalies(rows, nodes, **columns, contamination=0.04, chunk_rows=700, key_schema="i long")
        return nodes, labels.where("site = 's'").orderBy("i").toPandas()

    nodes, first = run(df)
    pd.testing.assert_frame_equal(first, run(df.where("site = 's'").repartition(7))[1])
    share = first.is_anomaly.mean()
    assert 0.035 <= share <= 0.045
    assert first[first.i >= 10_000].is_anomaly.all()
    assert nodes.select("group_key", "tree").distinct().count() == 100


def test_each_tree_draws_distinct_rows_of_the_whole_group(spark):
    rows = spark.range(60_000).selectExpr("'s' as site", "id as i", "rand(4) as x")
    stored = spark.createDataFrame(rows.toPandas())

    def drawn(df):
        return forest.draw_samples(df, "site", ["i"], ["x"], 40, 256, 3).groupBy("tree").agg({"i": "collect_set"}).toPandas()

    first, again = drawn(stored), drawn(stored.repartition(9))
    trees = {t: sorted(s) for t, s in first.itertuples(index=False)}
    assert trees == {t: sorted(s) for t, s in again.itertuples(index=False)}
    assert len(trees) == 40 and all(len(s) == 256 for s in trees.values())
    assert min(min(s) for s in trees.values()) < 1_000 and max(max(s) for s in trees.values()) > 59_000
    # Trees draw from all rows, not from a common pool.
    assert len(set().union(*trees.values())) > 9_000


def test_readings_are_never_gathered_on_the_driver(spark, tmp_path):
    # Equal times and values take almost no room on disk, so Spark takes this table for a small one.
    hours = spark.range(50_000).selectExpr("'s' as site_id", "timestamp_ntz '2023-01-01' + make_interval(0, 0, 0, 0, id) as hour_ts", "false as is_macro_outlier")
    hours.write.parquet(str(tmp_path / "hours"))
    readings = hours.selectExpr("site_id", "hour_ts as ts", "1D as mw")
    spread = detect.spread_hourly(readings, spark.read.parquet(str(tmp_path / "hours")))
    assert "Broadcast" not in spread._jdf.queryExecution().executedPlan().toString()


def test_drawn_rows_reach_the_fit_once_and_not_by_tree(spark):
    rows = spark.range(3_000).selectExpr("'s' as site", "id as i", "cast(id % 977 as double) as x")
    drawn = forest._drawn_rows(rows, "site", ["i"], ["x"], 40, 256, 3)
    assert drawn.count() == drawn.select("i").distinct().count() <= 3_000
    assert drawn.selectExpr("sum(size(trees))").first()[0] == 40 * 256
