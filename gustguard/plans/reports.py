"""Reports over flagged series: counts, runs, weeks, labels and coverage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustguard.functions.timeparts import week_end
from gustguard.plans import detect
from gustguard.plans.fleet import Fleet
from gustguard.session import materialize, shuffled
from gustguard.settings import Settings


def statistical(fleet: Fleet, keep_stats: bool = False) -> DataFrame:
    """The model-free detector over every site (see ``detect.detect_statistical``)."""
    return detect.detect_statistical(fleet.production, fleet.capacity, fleet.settings, keep_stats)


def hybrid_rules(fleet: Fleet) -> DataFrame:
    """Hourly rule flags of the sites routed to the weather-aware detector."""
    hours = fleet.hourly_weather.join(fleet.routed("HYBRID"), "site_id", "left_semi")
    return detect.hybrid_rule_flags(hours, fleet.capacity, fleet.settings)


def hybrid_hour_breakdown(rules: DataFrame) -> DataFrame:
    return rules.groupBy("site_id").agg(
        F.count("*").alias("hours"),
        F.count_if("is_negative").alias("n_negative"),
        F.count_if("is_no_wind").alias("n_no_wind"),
        F.count_if("is_high_output").alias("n_high_output"),
        F.count_if(F.col("is_negative") | F.col("is_no_wind")).alias("n_rule_hours"),
    )


def flagged_points(flagged: DataFrame) -> DataFrame:
    """Flagged readings labelled 'macro' or 'micro'."""
    kind = F.when(F.col("is_macro_outlier"), "macro").otherwise("micro")
    return flagged.where(F.col("final_outlier")).select("site_id", "ts", "mw", kind.alias("kind"))


def frozen_sensor_runs(stats: DataFrame) -> DataFrame:
    """Maximal runs of frozen rows, consecutive in each site's non-macro order.

    ``stats`` is a detector output with rolling statistics and ``seq`` kept.
    Run starts and ends are found by looking up the neighbouring positions, so
    only the (few) runs themselves are ranked per site.
    """
    frozen = materialize(stats.where(F.col("is_frozen")).select("site_id", "seq", "ts", "mw"), "frozen")
    prev = frozen.select("site_id", (F.col("seq") + 1).alias("seq"))
    nxt = frozen.select("site_id", (F.col("seq") - 1).alias("seq"))
    starts = frozen.join(shuffled(prev), ["site_id", "seq"], "left_anti")
    ends = frozen.join(shuffled(nxt), ["site_id", "seq"], "left_anti")
    k = Window.partitionBy("site_id").orderBy("seq")
    starts = starts.withColumn("k", F.row_number().over(k))
    ends = ends.select("site_id", F.col("seq").alias("end_seq"), F.col("ts").alias("run_end")).withColumn(
        "k", F.row_number().over(Window.partitionBy("site_id").orderBy("end_seq"))
    )
    return starts.join(shuffled(ends), ["site_id", "k"]).select(
        "site_id",
        F.col("ts").alias("run_start"),
        "run_end",
        (F.col("end_seq") - F.col("seq") + 1).alias("n_rows"),
        "mw",
    )


def statistical_flag_breakdown(stats: DataFrame) -> DataFrame:
    return stats.groupBy("site_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("mw").isNull()).alias("n_null"),
        F.count_if("is_negative").alias("n_negative"),
        F.count_if("is_over_capacity").alias("n_over_capacity"),
        F.count_if("is_envelope").alias("n_envelope"),
        F.count_if("is_frozen").alias("n_frozen"),
        F.count_if("final_outlier").alias("n_final"),
    )


def outlier_rate(flagged: DataFrame) -> DataFrame:
    """site_id, n_rows, flagged_pct = 100 x share of final flags (null readings count)."""
    return flagged.groupBy("site_id").agg(
        F.count("*").alias("n_rows"),
        (F.avg(F.col("final_outlier").cast("double")) * 100).alias("flagged_pct"),
    )


def weekly_outlier_counts(flagged: DataFrame) -> DataFrame:
    """Flags per Monday-to-Sunday week labelled by its Sunday; empty weeks count 0."""
    counts = (
        flagged.withColumn("week_end", week_end(F.col("ts")))
        .groupBy("site_id", "week_end")
        .agg(F.count_if("final_outlier").alias("n_flagged"))
    )
    span = counts.groupBy("site_id").agg(F.min("week_end").alias("lo"), F.max("week_end").alias("hi"))
    weeks = span.select(
        "site_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_end")
    )
    return weeks.join(shuffled(counts), ["site_id", "week_end"], "left").select(
        "site_id", "week_end", F.coalesce("n_flagged", F.lit(0)).cast("bigint").alias("n_flagged")
    )


def worst_week(weekly: DataFrame) -> DataFrame:
    """The week with the most flags per site; the earliest wins ties."""
    best = F.min(F.struct((-F.col("n_flagged")).alias("neg"), F.col("week_end")))
    return weekly.groupBy("site_id").agg(best.alias("b")).select(
        "site_id", F.col("b.week_end").alias("week_end"), (-F.col("b.neg")).alias("n_flagged")
    )


def worst_week_slice(flagged: DataFrame, settings: Settings, worst: DataFrame | None = None) -> DataFrame:
    """Readings from week_end - 7 days to week_end, both included.

    By default this keeps the historical slice, which ends at the Sunday 00:00
    label; ``aligned_worst_week`` shifts it to cover the counted week itself.
    """
    if worst is None:
        flagged = materialize(flagged, "flags")
        worst = materialize(worst_week(weekly_outlier_counts(flagged)), "worst-weeks")
    end = F.col("week_end")
    if settings.aligned_worst_week:
        lo, hi = end - F.expr("INTERVAL 6 DAYS"), end + F.expr("INTERVAL 1 DAYS")
        cond = (F.col("ts") >= lo) & (F.col("ts") < hi)
    else:
        cond = F.col("ts").between(end - F.expr("INTERVAL 7 DAYS"), end)
    return flagged.join(worst.select("site_id", "week_end"), "site_id").where(cond)


def output_labels(fleet: Fleet) -> DataFrame:
    s = fleet.settings
    detected = fleet.routes.where(F.col("route").isin("HYBRID", "ISOLATED"))
    name = F.element_at(F.split("production_path", "/"), -1)
    stem = F.regexp_replace(name, r"\.csv$", "")
    out_name = F.concat(stem, F.lit(s.output_suffix))
    return detected.join(fleet.production_choice, "site_id").select(
        "site_id",
        out_name.alias("output_name"),
        F.concat("site_dir", F.lit("/"), out_name).alias("output_path"),
        "mode",
    )


def site_weather_coverage(fleet: Fleet) -> DataFrame:
    cover = fleet.weather.groupBy("site_id").agg(
        F.first("source").alias("source"),
        F.count("*").alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if(F.col("ws").isNull()).alias("n_null_ws"),
    )
    zero = F.lit(0).cast("bigint")
    return (
        cover.join(fleet.overlap, "site_id", "left")
        .join(fleet.sample_gate.select("site_id", "complete_hours"), "site_id", "left")
        .select(
            "site_id", "source", "n_rows", "first_ts", "last_ts", "n_null_ws",
            F.coalesce("n_overlap", zero).alias("n_overlap"),
            F.coalesce("complete_hours", zero).alias("complete_hours"),
        )
    )


def flag_rates(flags: dict[str, DataFrame], routes: DataFrame) -> DataFrame:
    """Readings and flags of each detector mode by site, and pooled by route with a null site_id."""
    counts = [
        df.groupBy("site_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if("is_macro_outlier").alias("n_macro"),
            F.count_if("is_micro_outlier").alias("n_micro"),
        )
        .withColumn("mode", F.lit(mode))
        for mode, df in flags.items()
    ]
    by_site = reduce(DataFrame.unionByName, counts).join(routes, "site_id")
    sums = [F.sum(c).alias(c) for c in ("n_rows", "n_macro", "n_micro")]
    return by_site.groupingSets([["route", "site_id", "mode"], ["route", "mode"]], "route", "site_id", "mode").agg(*sums).withColumn(
        "flagged_pct", 100 * (F.col("n_macro") + F.col("n_micro")) / F.col("n_rows")
    )
