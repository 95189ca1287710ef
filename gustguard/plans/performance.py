"""What a site's wind says of its power: losses against its usual output, predictions and clock errors.

All tables hold one row per site and clock hour at most, so a window over one
site's hours stays small however many readings the site has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustguard.functions.timeparts import floor_hour, hour_number
from gustguard.plans.energy import BINS_PER_MS, wind_bin
from gustguard.session import shuffled

CUT_IN_WS = 3.5
SHORT_SHARE = 0.5
TOLERANCE = 1e-6
MIN_TRAINING_HOURS = 100
HELD_OUT_DAYS = 7
MAX_SHIFT = 12
MIN_PAIRS = 24
MIN_SPREAD = 1e-4
TIE = 1e-9


def production_loss_events(hours: DataFrame) -> DataFrame:
    """Spells in which a site made less than half of what it usually makes in such wind.

    ``hours`` has site_id, hour_ts, mw and ws. A site's usual output is the
    median power of all its hours in the same half-metre-per-second bin, which
    outages hardly move. A missing hour or an hour that isn't short ends a spell.
    """
    hours = hours.select("site_id", "hour_ts", "mw", F.round("ws", 6).alias("ws")).withColumn("bin", wind_bin(F.col("ws")))
    usual = hours.groupBy("site_id", "bin").agg(F.median("mw").alias("expected"))
    short = hours.join(shuffled(usual), ["site_id", "bin"]).where(
        (F.col("ws") >= CUT_IN_WS) & (F.col("expected") > 0) & (F.col("mw") < SHORT_SHARE * F.col("expected") - TOLERANCE)
    )
    # Hours that follow each other keep the same distance to their row number.
    place = F.row_number().over(Window.partitionBy("site_id").orderBy("hour_ts"))
    return (
        short.withColumn("spell", hour_number(F.col("hour_ts")) - place)
        .groupBy("site_id", "spell")
        .agg(
            F.min("hour_ts").alias("start_ts"),
            F.max("hour_ts").alias("end_ts"),
            F.count("*").alias("hours"),
            F.avg("ws").alias("ws_mean"),
            F.sum("expected").alias("expected_energy"),
            F.sum(F.col("expected") - F.col("mw")).alias("lost_energy"),
        )
        .drop("spell")
    )


def forecast_site_power(profile: DataFrame, complete: DataFrame, hourly: DataFrame, weather: DataFrame) -> DataFrame:
    """Power predicted from wind speed for each site's last week and any weather after it.

    The model is learned from ``complete`` hours before the last week: the
    median power over a wind speed bin and the two beside it. Medians keep
    outages and stuck sensors from moving it. Wind beyond the learned bins takes
    the outermost one, and a gap between them the site's overall median. Sites with fewer than
    ``MIN_TRAINING_HOURS`` such hours get no rows.
    """
    cut = floor_hour(F.col("last_ts")) - F.expr(f"INTERVAL {HELD_OUT_DAYS} DAYS")
    cuts = profile.select("site_id", cut.alias("cut"))
    slot = F.floor(F.col("ws") * BINS_PER_MS)
    learned = complete.join(cuts, "site_id").where("hour_ts < cut").select("site_id", "mw", "cut", slot.alias("slot"))
    sites = (
        learned.groupBy("site_id")
        .agg(F.first("cut").alias("cut"), F.count("*").alias("n"), F.median("mw").alias("usual"), F.min("slot").alias("low"), F.max("slot").alias("high"))
        .where(F.col("n") >= MIN_TRAINING_HOURS)
    )
    beside = F.explode(F.array(F.col("slot") - 1, F.col("slot"), F.col("slot") + 1))
    curve = learned.select("site_id", "mw", beside.alias("slot")).groupBy("site_id", "slot").agg(F.median("mw").alias("typical"))
    asked = (
        weather.where("ws is not null and wd is not null")
        .where(F.col("ts") == floor_hour(F.col("ts")))
        .join(sites, "site_id")
        .where("ts >= cut")
        .select("site_id", F.col("ts").alias("hour_ts"), "ws", "wd", "usual", F.greatest("low", F.least("high", slot)).alias("slot"))
    )
    return (
        asked.join(shuffled(curve), ["site_id", "slot"], "left")
        .join(shuffled(hourly.select("site_id", "hour_ts", "mw")), ["site_id", "hour_ts"], "left")
        .select("site_id", "hour_ts", "ws", "wd", "mw", F.coalesce("typical", "usual").alias("predicted_mw"))
    )


def production_clock_check(hourly: DataFrame, weather: DataFrame) -> DataFrame:
    """The whole-hour shift at which each site's monthly power follows its wind best.

    A positive ``best_shift`` means that the production clock is behind. Hours meet
    weather by day, each weather row being sent to the two days it can reach,
    so 25 shifts cost two copies of the weather and not 25 of the power.
    """
    power = hourly.where("mw is not null").select("site_id", "mw", F.to_date("hour_ts").alias("day"), hour_number(F.col("hour_ts")).alias("hour"))
    day = F.to_date("ts")
    other = F.when(F.hour("ts") < MAX_SHIFT, F.date_sub(day, 1)).otherwise(F.date_add(day, 1))
    wind = (
        weather.where("ws is not null")
        .where(F.col("ts") == floor_hour(F.col("ts")))
        .select("site_id", "ws", F.explode(F.array(day, other)).alias("day"), hour_number(F.col("ts")).alias("wind_hour"))
    )
    shift = (F.col("wind_hour") - F.col("hour")).cast("int")
    shifts = (
        power.join(shuffled(wind), ["site_id", "day"])
        .where(shift.between(-MAX_SHIFT, MAX_SHIFT))
        .groupBy("site_id", F.trunc("day", "month").alias("month"), shift.alias("shift"))
        .agg(F.count("*").alias("n_pairs"), F.covar_samp("mw", "ws").alias("joint"), F.stddev_samp("mw").alias("mw_std"), F.stddev_samp("ws").alias("ws_std"))
        .where((F.col("n_pairs") > MIN_PAIRS) & (F.col("mw_std") >= MIN_SPREAD) & (F.col("ws_std") >= MIN_SPREAD))
        # F.corr stops the job where a series is constant.
        .withColumn("r", F.try_divide("joint", F.col("mw_std") * F.col("ws_std")))
    )
    # Structs compare field by field: the smaller shift first, then the negative one.
    found = shifts.groupBy("site_id", "month").agg(
        F.max("r").alias("highest"),
        F.max(F.when(F.col("shift") == 0, F.col("r"))).alias("correlation_unshifted"),
        F.collect_list(F.struct(F.abs("shift").alias("size"), "shift", "n_pairs", "r")).alias("shifts"),
    )
    best = F.array_min(F.filter("shifts", lambda s: s["r"] >= F.col("highest") - TIE))
    return found.withColumn("best", best).select(
        "site_id", "month", F.col("best.shift").alias("best_shift"), "best.n_pairs", F.col("best.r").alias("correlation"), "correlation_unshifted"
    )
