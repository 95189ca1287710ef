"""Exact nearest grid point per site and grid layout, by equi-joins on cells.

Distances are Euclidean in raw degrees; ties go to the smaller point index.
Instead of measuring every site against every grid point, points are bucketed
into square cells about one grid step wide:

1. an upper bound ``U`` comes from the 3x3 cells around the site's position
   clamped into the layout's bounding box;
2. the exact answer is searched among points in the latitude cell rows within
   ``U`` of the site, filtered to the longitude window within ``U``.

Any point closer than ``U`` lies in that window, so the result is exact. The
candidate count per site stays near a few cells for sites inside the grid and
reaches the whole grid only for sites far outside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustguard.functions.wind import grid_distance

_SLACK = 1e-9


def layout_points(layouts: DataFrame) -> DataFrame:
    """(layout_id, point_idx, grid_lat, grid_lon) with null coordinates dropped."""
    zipped = layouts.select("layout_id", F.posexplode(F.arrays_zip("lat_flat", "lon_flat")).alias("point_idx", "p"))
    return zipped.select(
        "layout_id",
        F.col("point_idx").cast("int").alias("point_idx"),
        F.col("p.lat_flat").alias("grid_lat"),
        F.col("p.lon_flat").alias("grid_lon"),
    ).where(F.col("grid_lat").isNotNull() & F.col("grid_lon").isNotNull() & ~F.isnan("grid_lat") & ~F.isnan("grid_lon"))


def _geometry(points: DataFrame) -> DataFrame:
    g = points.groupBy("layout_id").agg(
        F.min("grid_lat").alias("min_lat"),
        F.max("grid_lat").alias("max_lat"),
        F.min("grid_lon").alias("min_lon"),
        F.max("grid_lon").alias("max_lon"),
        F.count("*").alias("n"),
    )
    span = F.greatest(F.col("max_lat") - F.col("min_lat"), F.col("max_lon") - F.col("min_lon"))
    step = span / F.greatest(F.sqrt(F.col("n")) - 1, F.lit(1.0))
    return g.withColumn("cell", F.when(step > 0, step).otherwise(F.lit(1.0)))


def _cell(value: str, origin: str) -> F.Column:
    return F.floor((F.col(value) - F.col(origin)) / F.col("cell")).cast("long")


def nearest_points(sites: DataFrame, layouts: DataFrame) -> DataFrame:
    """For each (site, layout): the nearest point_idx, its coordinates and distance.

    ``sites`` holds (site_id, lat, lon) with non-null coordinates; ``layouts``
    holds (layout_id, lat_flat, lon_flat). The pairing of sites with layouts is
    the output itself: layouts are the few distinct grids of the forecast
    product and do not grow with the readings.
    """
    points = layout_points(layouts)
    geometry = _geometry(points)
    cells = points.join(geometry.select("layout_id", "min_lat", "min_lon", "cell"), "layout_id").select(
        "layout_id", "point_idx", "grid_lat", "grid_lon",
        _cell("grid_lat", "min_lat").alias("lat_cell"), _cell("grid_lon", "min_lon").alias("lon_cell"),
    )
    pairs = sites.select("site_id", "lat", "lon").crossJoin(F.broadcast(geometry))

    # 1. Upper bound from the cells around the clamped position.
    clamped = pairs.select(
        "site_id", "layout_id", "lat", "lon",
        F.floor((F.least(F.greatest("lat", "min_lat"), "max_lat") - F.col("min_lat")) / F.col("cell")).cast("long").alias("ci"),
        F.floor((F.least(F.greatest("lon", "min_lon"), "max_lon") - F.col("min_lon")) / F.col("cell")).cast("long").alias("cj"),
    )
    offsets = F.explode(F.array(*[F.struct(F.lit(a).alias("di"), F.lit(b).alias("dj")) for a in (-1, 0, 1) for b in (-1, 0, 1)]))
    around = clamped.select("site_id", "layout_id", "lat", "lon", "ci", "cj", offsets.alias("o")).select(
        "site_id", "layout_id", "lat", "lon",
        (F.col("ci") + F.col("o.di")).alias("lat_cell"), (F.col("cj") + F.col("o.dj")).alias("lon_cell"),
    )
    bound = (
        around.join(cells, ["layout_id", "lat_cell", "lon_cell"])
        .groupBy("site_id", "layout_id")
        .agg(F.min(grid_distance(F.col("lat"), F.col("lon"), F.col("grid_lat"), F.col("grid_lon"))).alias("upper"))
    )

    # 2. Exact search in the latitude rows within the bound.
    unbounded = F.col("upper").isNull()
    reach = F.col("upper") * (1 + _SLACK) + _SLACK
    last_row = F.floor((F.col("max_lat") - F.col("min_lat")) / F.col("cell")).cast("long")
    lo = F.greatest(F.lit(0).cast("long"), F.floor((F.col("lat") - F.col("reach") - F.col("min_lat")) / F.col("cell")).cast("long"))
    hi = F.least(last_row, F.floor((F.col("lat") + F.col("reach") - F.col("min_lat")) / F.col("cell")).cast("long"))
    rows = (
        pairs.join(bound, ["site_id", "layout_id"], "left")
        .withColumn("reach", F.when(unbounded, F.lit(float("inf"))).otherwise(reach))
        .withColumn("lo", F.when(unbounded, F.lit(0).cast("long")).otherwise(lo))
        .withColumn("hi", F.when(unbounded, last_row).otherwise(hi))
        .where(F.col("lo") <= F.col("hi"))
        .select("site_id", "layout_id", "lat", "lon", "reach", F.explode(F.sequence("lo", "hi")).alias("lat_cell"))
    )
    candidates = rows.join(cells, ["layout_id", "lat_cell"]).where(
        F.abs(F.col("grid_lon") - F.col("lon")) <= F.col("reach")
    )
    dist = grid_distance(F.col("lat"), F.col("lon"), F.col("grid_lat"), F.col("grid_lon"))
    best = F.min(F.struct(dist.alias("distance"), F.col("point_idx"), F.col("grid_lat"), F.col("grid_lon")))
    return (
        candidates.groupBy("site_id", "layout_id")
        .agg(best.alias("b"))
        .select(
            "site_id", "layout_id",
            F.col("b.point_idx").alias("point_idx"), F.col("b.grid_lat").alias("grid_lat"),
            F.col("b.grid_lon").alias("grid_lon"), F.col("b.distance").alias("distance"),
        )
    )
