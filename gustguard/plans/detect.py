"""Detectors: physical rules (macro), rolling envelope and frozen sensor (micro).

Every detector returns the site's full series with three never-null flags:
is_macro_outlier, is_micro_outlier (never set on a macro row) and
final_outlier = macro or micro. Rows are never removed or repaired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustguard.functions.timeparts import floor_hour
from gustguard.operators.rolling import rolling_stats
from gustguard.session import shuffled
from gustguard.settings import Settings

FLAGS = ["is_macro_outlier", "is_micro_outlier", "final_outlier"]


def _false_if_null(x: Column) -> Column:
    return F.coalesce(x, F.lit(False))


def bound_flags(prod: DataFrame, capacity: DataFrame, settings: Settings) -> DataFrame:
    """Add is_negative and is_over_capacity to raw readings (null mw gives false)."""
    mw = F.col("mw")
    return prod.join(capacity, "site_id", "left").select(
        *prod.columns,
        _false_if_null(mw < settings.negative_mw).alias("is_negative"),
        _false_if_null(mw > F.col("capacity_mw") * settings.over_capacity_factor).alias("is_over_capacity"),
    )


def with_rolling(marked: DataFrame, settings: Settings) -> DataFrame:
    """Rolling statistics over each site's non-macro rows; macro rows get nulls.

    Macro rows are taken out of the sequence, not blanked: the frames are
    partitioned by (site_id, is_macro_outlier) and the macro side is masked.
    """
    stats = rolling_stats(
        marked, "mw", settings.window, settings.frozen_window, settings.rolling_block_rows,
        keys=("site_id", "is_macro_outlier"),
    )
    clean = ~F.col("is_macro_outlier")
    return stats.select(
        *[c for c in stats.columns if c not in ("seq", "roll_mean", "roll_std", "trailing_std")],
        *[F.when(clean, F.col(c)).alias(c) for c in ("seq", "roll_mean", "roll_std", "trailing_std")],
    )


def envelope_flag(sigma: float, settings: Settings) -> Column:
    mw, mean, std = F.col("mw"), F.col("roll_mean"), F.col("roll_std")
    half = F.lit(sigma) * (std + F.lit(settings.buffer_mw))
    return _false_if_null((mw > mean + half) | (mw < mean - half))


def frozen_flag(settings: Settings) -> Column:
    return _false_if_null((F.col("trailing_std") < settings.frozen_std) & (F.col("mw") > settings.frozen_floor_mw))


def micro_flags(marked: DataFrame, sigma: float, settings: Settings, keep_stats: bool = False) -> DataFrame:
    """Given is_macro_outlier, add is_micro_outlier and final_outlier."""
    rolled = with_rolling(marked, settings)
    macro = F.col("is_macro_outlier")
    out = (
        rolled.withColumn("is_envelope", ~macro & envelope_flag(sigma, settings))
        .withColumn("is_frozen", ~macro & frozen_flag(settings))
        .withColumn("is_micro_outlier", F.col("is_envelope") | F.col("is_frozen"))
        .withColumn("final_outlier", macro | F.col("is_micro_outlier"))
    )
    if not keep_stats:
        out = out.drop("seq", "roll_mean", "roll_std", "trailing_std", "is_envelope", "is_frozen")
    return out


def detect_statistical(prod: DataFrame, capacity: DataFrame, settings: Settings, keep_stats: bool = False) -> DataFrame:
    """Physical bounds, then the sigma-3.5 envelope and frozen test on the rest."""
    bounded = bound_flags(prod.select("site_id", "ts", "mw"), capacity, settings)
    marked = bounded.withColumn("is_macro_outlier", F.col("is_negative") | F.col("is_over_capacity"))
    flagged = micro_flags(marked, settings.sigma_statistical, settings, keep_stats)
    if not keep_stats:
        flagged = flagged.drop("is_negative", "is_over_capacity")
    return flagged


def hybrid_rule_flags(hourly_weather: DataFrame, capacity: DataFrame, settings: Settings) -> DataFrame:
    """Hourly rules: negative power, power without wind, high output (for the veto)."""
    mw, ws = F.col("mw"), F.col("ws")
    return hourly_weather.join(capacity, "site_id", "left").select(
        "site_id", "hour_ts", "mw", "ws", "wd",
        _false_if_null(mw < settings.negative_mw).alias("is_negative"),
        _false_if_null((ws < settings.cut_in_ws) & (mw > settings.no_wind_mw)).alias("is_no_wind"),
        _false_if_null(mw > F.col("capacity_mw") * settings.high_output_factor).alias("is_high_output"),
    )


def spread_hourly(prod: DataFrame, hourly_macro: DataFrame) -> DataFrame:
    """Give every reading its hour's macro flag; hours without a flag give false."""
    hours = hourly_macro.select("site_id", "hour_ts", F.col("is_macro_outlier").alias("_hour_macro"))
    return (
        prod.select("site_id", "ts", "mw")
        .withColumn("hour_ts", floor_hour(F.col("ts")))
        .join(shuffled(hours), ["site_id", "hour_ts"], "left")
        .select("site_id", "ts", "mw", _false_if_null(F.col("_hour_macro")).alias("is_macro_outlier"))
    )


def detect_hybrid_rules_only(prod: DataFrame, rules: DataFrame, settings: Settings) -> DataFrame:
    hourly_macro = rules.select("site_id", "hour_ts", (F.col("is_negative") | F.col("is_no_wind")).alias("is_macro_outlier"))
    return micro_flags(spread_hourly(prod, hourly_macro), settings.sigma_hybrid, settings)


def hybrid_macro(rules: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Hourly macro flag: a rule, or a forest anomaly not vetoed by high output."""
    joined = rules.join(shuffled(anomalies.select("site_id", "hour_ts", "is_anomaly")), ["site_id", "hour_ts"], "left")
    anomaly = _false_if_null(F.col("is_anomaly"))
    macro = F.col("is_negative") | F.col("is_no_wind") | (anomaly & ~F.col("is_high_output"))
    return joined.select(
        "site_id", "hour_ts", "mw", "ws", "wd", anomaly.alias("is_anomaly"), macro.alias("is_macro_outlier"),
        "is_negative", "is_no_wind", "is_high_output",
    )


def detect_hybrid(prod: DataFrame, hourly_frame: DataFrame, settings: Settings) -> DataFrame:
    return micro_flags(spread_hourly(prod, hourly_frame), settings.sigma_hybrid, settings)


def detect_isolated(prod: DataFrame, capacity: DataFrame, anomalies: DataFrame, settings: Settings) -> DataFrame:
    """Bounds or a forest anomaly make a row macro; then the sigma-4.5 micro tests."""
    sigma = settings.isolated_sigma()
    bounded = bound_flags(prod.select("site_id", "ts", "mw"), capacity, settings)
    marked = bounded.join(shuffled(anomalies.select("site_id", "ts", "is_anomaly")), ["site_id", "ts"], "left").withColumn(
        "is_macro_outlier", F.col("is_negative") | F.col("is_over_capacity") | _false_if_null(F.col("is_anomaly"))
    )
    return micro_flags(marked.drop("is_negative", "is_over_capacity", "is_anomaly"), sigma, settings)
