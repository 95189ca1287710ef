"""Per-site metadata records: rated capacity and coordinates, with provenance.

A record is a JSON object. Values are read as text first and then as numbers,
so a stray type or a truncated body degrades to "absent" instead of failing.
Null and NaN numbers count as absent; zero is a valid coordinate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustguard.settings import Settings

_INFO_CAPACITY = "CAPACITY [MW]"
_INFO_LAT = "GPS Lat"
_INFO_LON = "GPS Lon"


def _number(text: Column) -> Column:
    """JSON number text to double; quoted non-finite literals are numbers too; NaN is absent."""
    value = F.regexp_replace(text, r'^"(NaN|Infinity|-Infinity|\+Infinity)"$', "$1").try_cast("double")
    return F.when(~F.isnan(value), value)


def _nonzero(x: Column) -> Column:
    return F.when(x != 0, x)


def parsed_records(sites: DataFrame, records: DataFrame, settings: Settings) -> DataFrame:
    """Join each site to its metadata record and pull out the candidate values."""
    bodies = records.select(
        F.element_at(F.split("path", "/"), -2).alias("_site"),
        F.col("path").alias("_record_path"),
        "body",
    )
    expected = F.concat(F.col("site_dir"), F.lit("/" + settings.metadata_name))
    # As an array's only element, so that text after the object spoils it.
    objects = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), "array<map<string,string>>", {"mode": "PERMISSIVE"})
    rec = F.when(F.size(objects) == 1, F.get(objects, 0))
    joined = sites.join(
        bodies, (F.col("_site") == F.col("site_id")) & (F.col("_record_path") == expected), "left"
    ).withColumn("rec", rec)
    info = F.from_json(F.col("rec")["info"], "array<map<string,string>>")
    first = F.get(info, 0)
    return joined.select(
        "site_id",
        F.col("rec").isNotNull().alias("has_record"),
        _number(F.col("rec")["new_rated"]).alias("new_rated"),
        _number(F.col("rec")["rated"]).alias("rated"),
        _number(F.col("rec")["capacity"]).alias("capacity"),
        _number(F.col("rec")["lat"]).alias("rec_lat"),
        _number(F.col("rec")["long"]).alias("rec_lon"),
        _number(first[_INFO_CAPACITY]).alias("info_capacity"),
        _number(first[_INFO_LAT]).alias("info_lat"),
        _number(first[_INFO_LON]).alias("info_lon"),
        F.coalesce(F.map_contains_key(first, F.lit(_INFO_LAT)), F.lit(False)).alias("info_has_gps"),
    )


def resolve_site_metadata(parsed: DataFrame, settings: Settings) -> DataFrame:
    """capacity_mw, lat and lon of every site (default capacity without a record)."""
    c = F.col
    default = F.lit(settings.default_capacity_mw)
    capacity = F.coalesce(
        _nonzero(c("new_rated")),
        _nonzero(c("rated")),
        F.when(c("capacity").isNotNull(), F.coalesce(_nonzero(c("capacity")), default)),
        _nonzero(c("info_capacity")),
        default,
    )
    lat = F.when(c("info_has_gps"), c("info_lat")).otherwise(c("rec_lat"))
    lon = F.when(c("info_has_gps"), c("info_lon")).otherwise(c("rec_lon"))
    return parsed.select(
        "site_id", "has_record", capacity.alias("capacity_mw"), lat.alias("lat"), lon.alias("lon")
    )


def site_metadata_provenance(parsed: DataFrame) -> DataFrame:
    """Which rule supplied each site's capacity and coordinates."""
    c = F.col
    capacity_source = (
        F.when(_nonzero(c("new_rated")).isNotNull(), "new_rated")
        .when(_nonzero(c("rated")).isNotNull(), "rated")
        .when(c("capacity").isNotNull(), F.when(c("capacity") != 0, "capacity").otherwise("default"))
        .when(_nonzero(c("info_capacity")).isNotNull(), "info")
        .otherwise("default")
    )
    coord_source = F.when(c("info_has_gps"), "info").when(c("has_record"), "record").otherwise("none")
    both = (
        c("info_lat").isNotNull() & c("info_lon").isNotNull() & c("rec_lat").isNotNull() & c("rec_lon").isNotNull()
    )
    disagrees = both & ((c("info_lat") != c("rec_lat")) | (c("info_lon") != c("rec_lon")))
    return parsed.select(
        "site_id",
        capacity_source.alias("capacity_source"),
        coord_source.alias("coord_source"),
        F.coalesce(disagrees, F.lit(False)).alias("info_disagrees"),
    )
