"""Site weather derived from forecast grids, and the weather each site uses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustguard.operators.nearest import nearest_points
from gustguard.session import materialize
from gustguard.sources.forecast import flat_wind_fields, grid_layouts, wind_at, with_layout

# A snapshot meets its layout's sites in lists of about this length.
SITES_PER_LIST = 1_000


def nearest_grid_point(sites: DataFrame, valid: DataFrame) -> DataFrame:
    """Each site's nearest point on every layout, with the layout's period."""
    layouts = grid_layouts(valid)
    chosen = nearest_points(sites, layouts.select("layout_id", "lat_flat", "lon_flat"))
    return chosen.join(layouts.select("layout_id", "n_snapshots", "first_ts", "last_ts"), "layout_id")


def winning_snapshots(valid: DataFrame) -> DataFrame:
    """One snapshot per valid time: the one from the smallest file name.

    Every site sees every layout, so the winner of a time is the same for all
    sites and is chosen once, from the keys alone. The winner table has one row
    per forecast hour (about 8,800 a year), so it is broadcast and the grids
    themselves never move.
    """
    winners = valid.groupBy("ts").agg(F.min("source_file").alias("source_file"))
    return valid.join(F.broadcast(winners), ["ts", "source_file"], "left_semi")


def build_site_weather(sites: DataFrame, valid: DataFrame) -> DataFrame:
    """Weather per (site_id, ts) from the nearest point of the winning snapshot.

    Each winning snapshot's grids are flattened once for each list of its
    layout's sites, and every site's point is picked from the flattened arrays
    in one pass, so no grid is copied per site.
    """
    snaps = with_layout(winning_snapshots(valid)).select("source_file", "ts", "layout_id", *flat_wind_fields())
    joined = snaps.join(_site_targets(sites, valid), "layout_id")
    picked = F.transform("targets", lambda t: F.struct(
        t["site_id"].alias("site_id"), t["point_idx"].alias("point_idx"),
        t["grid_lat"].alias("grid_lat"), t["grid_lon"].alias("grid_lon"),
        *wind_at(t["point_idx"]),
    ))
    return joined.select("source_file", "ts", F.explode(picked).alias("p")).select(
        "p.site_id", "ts", "p.ws", "p.wd", "p.grid_lat", "p.grid_lon", "p.point_idx", "source_file"
    )


def _site_targets(sites: DataFrame, valid: DataFrame) -> DataFrame:
    """(layout_id, targets): each layout's sites with their nearest point, in lists of bounded length.

    The points are stored first, so Spark knows their size and broadcasts the lists while they are small.
    """
    nearest = materialize(nearest_grid_point(sites, valid), "grid-points")
    part = F.pmod(F.xxhash64("site_id"), F.lit(1 + nearest.count() // SITES_PER_LIST))
    return (
        nearest.groupBy("layout_id", part.alias("part"))
        .agg(F.collect_list(F.struct("site_id", "point_idx", "grid_lat", "grid_lon")).alias("targets"))
        .drop("part")
    )


def derived_weather_variables(sites: DataFrame, valid: DataFrame) -> DataFrame:
    """Every field of each derived row's snapshot at its grid point, as (variable, value).

    A snapshot without WS or WD also gets the derived value under that name.
    As in ``build_site_weather``, each winning snapshot's grids are flattened
    once and all its sites' points are picked from them.
    """
    snaps = with_layout(winning_snapshots(valid)).select(
        "ts", "layout_id", *flat_wind_fields(),
        F.transform_values("fields", lambda _, grid: F.flatten(grid)).alias("_flat_fields"),
    )
    joined = snaps.join(_site_targets(sites, valid), "layout_id")

    def at_site(target: Column) -> Column:
        pos = target["point_idx"]
        named = lambda name, value: F.struct(name.alias("variable"), value.alias("value"))
        ws, wd = wind_at(pos)
        stored = F.transform(F.map_entries("_flat_fields"), lambda field: named(field["key"], F.get(field["value"], pos)))
        derived = F.array(F.when(~F.col("_has_ws"), named(F.lit("WS"), ws)), F.when(~F.col("_has_wd"), named(F.lit("WD"), wd)))
        return F.struct(target["site_id"].alias("site_id"), F.concat(stored, F.array_compact(derived)).alias("values"))

    return (
        joined.select("ts", F.explode(F.transform("targets", at_site)).alias("site"))
        .select("site.site_id", "ts", F.explode("site.values").alias("value"))
        .select("site_id", "ts", "value.variable", "value.value")
    )


def resolve_site_weather(stored: DataFrame, derived: DataFrame) -> DataFrame:
    """Stored weather where a site has a stored file, derived weather otherwise."""
    return stored.select("site_id", "ts", "ws", "wd", F.lit("STORED").alias("source")).unionByName(
        derived.select("site_id", "ts", "ws", "wd", F.lit("DERIVED").alias("source"))
    )
