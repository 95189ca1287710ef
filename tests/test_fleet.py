"""Laws of the whole fleet run on the smallest data folder, including the odd copy."""

import pytest
from pyspark.sql import functions as F

from gustguard import jobs


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_fleet_run_laws(spark, data_root, scale, tmp_path):
    folder = str(data_root / scale)
    flags = jobs.run_fleet(spark, folder, output_root=str(tmp_path / "out"))
    routes = jobs.route_sites(spark, folder)
    detected = routes.where(F.col("route").isin("HYBRID", "ISOLATED"))
    prod = jobs.normalize_production(spark, folder).join(detected.select("site_id"), "site_id", "left_semi")

    assert flags.columns == ["site_id", "ts", "mw", "mode", "is_macro_outlier", "is_micro_outlier", "final_outlier"]
    assert flags.count() == prod.count()
    assert flags.select("site_id", "ts").distinct().count() == flags.count()
    assert prod.select("site_id", "ts").exceptAll(flags.select("site_id", "ts")).count() == 0
    bad = flags.where(
        F.col("is_macro_outlier").isNull() | F.col("is_micro_outlier").isNull() | F.col("final_outlier").isNull()
        | (F.col("is_macro_outlier") & F.col("is_micro_outlier"))
        | (F.col("final_outlier") != (F.col("is_macro_outlier") | F.col("is_micro_outlier")))
    )
    assert bad.count() == 0
    modes = {r["site_id"]: r["mode"] for r in detected.collect()}
    got = {r["site_id"]: r["mode"] for r in flags.select("site_id", "mode").distinct().collect()}
    assert got == {k: v for k, v in modes.items() if k in got}
    assert jobs.read_latest_series(spark, str(tmp_path / "out")).select(*flags.columns).exceptAll(flags).count() == 0
    (run,) = (tmp_path / "out").glob("fleet-run-*")
    written = spark.read.parquet(str(run / "status"))
    assert written.count() == routes.count()


def test_hybrid_rules_only_flags_follow_hourly_rules(spark, data_root):
    folder = str(data_root / "sf0.001")
    rules = jobs.hybrid_rule_flags(spark, folder)
    flags = jobs.detect_hybrid_rules_only(spark, folder)
    hour_flags = rules.select(
        "site_id", "hour_ts", (F.col("is_negative") | F.col("is_no_wind")).alias("rule")
    )
    joined = flags.withColumn("hour_ts", F.date_trunc("hour", "ts").cast("timestamp_ntz")).join(
        hour_flags, ["site_id", "hour_ts"], "left"
    )
    mismatch = joined.where(F.col("is_macro_outlier") != F.coalesce("rule", F.lit(False)))
    assert mismatch.count() == 0
