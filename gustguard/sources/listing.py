"""The fleet as found on disk: sites from the file listing, and each site's files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustguard.settings import DEFAULT, Settings

_SITE_AND_REST = r"^([^/]+)/(.+)$"


def _root(path: Column, settings: Settings) -> Column:
    if settings.data_root is not None:
        return F.lit(settings.data_root)
    marker = settings.root_marker.replace("/", r"\/")
    return F.regexp_extract(path, rf"^(.*?{marker})", 1)


def site_files(listing: DataFrame, settings: Settings) -> DataFrame:
    """Every listed file that lies inside a site directory, with its site.

    Columns: path, modified, site_dir, site_id, rel_path, file_name, direct
    (true when the file sits directly in the site directory).
    """
    root = _root(F.col("path"), settings)
    rest = F.when(F.startswith(F.col("path"), root) & (F.length(root) > 0),
                  F.substring(F.col("path"), F.length(root) + 1, 1 << 30))
    return (
        listing.select("path", "modified", root.alias("_root"), rest.alias("_rest"))
        .where(F.col("_rest").rlike(_SITE_AND_REST))
        .select(
            "path",
            "modified",
            F.regexp_extract("_rest", _SITE_AND_REST, 1).alias("site_id"),
            F.regexp_extract("_rest", _SITE_AND_REST, 2).alias("rel_path"),
            "_root",
        )
        .select(
            "path",
            "modified",
            F.concat("_root", "site_id").alias("site_dir"),
            "site_id",
            "rel_path",
            F.element_at(F.split("path", "/"), -1).alias("file_name"),
            (~F.col("rel_path").contains("/")).alias("direct"),
        )
    )


def discover_sites(files: DataFrame) -> DataFrame:
    """One row per site directory holding at least one listed file."""
    return files.groupBy("site_id").agg(
        F.first("site_dir").alias("site_dir"), F.count("*").alias("n_files")
    )


def is_production_candidate(file_name: Column, settings: Settings) -> Column:
    ok = file_name.endswith(settings.production_suffix)
    for word in settings.excluded_name_words:
        ok = ok & ~file_name.contains(word)
    return ok


def select_production_file(sites: DataFrame, files: DataFrame, settings: Settings) -> DataFrame:
    """Each site's production file: the smallest candidate path, or null."""
    candidates = (
        files.where(F.col("direct") & is_production_candidate(F.col("file_name"), settings))
        .groupBy("site_id")
        .agg(F.min("path").alias("production_path"), F.count("*").alias("n_candidates"))
    )
    return (
        sites.join(candidates, "site_id", "left")
        .select(
            "site_id",
            "site_dir",
            "production_path",
            F.coalesce("n_candidates", F.lit(0)).cast("bigint").alias("n_candidates"),
        )
    )


def stored_weather_files(files: DataFrame, settings: Settings) -> DataFrame:
    """(site_id, weather_path) for sites whose folder directly holds stored weather."""
    return (
        files.where(F.col("direct") & (F.col("file_name") == settings.stored_weather_name))
        .groupBy("site_id")
        .agg(F.min("path").alias("weather_path"))
    )


# Reference SQL (DuckDB dialect) over the raw tables, used to test the two
# listing jobs above.
DISCOVER_SITES_SQL = r"""
SELECT regexp_extract(path, '^.*?/sites/([^/]+)/.+$', 1) AS site_id, count(*) AS n_files
FROM folder_listing
WHERE regexp_matches(path, '^.*?/sites/[^/]+/.+$')
GROUP BY 1
"""

_EXCLUDED = " AND ".join(f"NOT contains(rel_path, '{word}')" for word in DEFAULT.excluded_name_words)
SELECT_PRODUCTION_FILE_SQL = rf"""
WITH files AS (
    SELECT path,
           regexp_extract(path, '^.*?/sites/([^/]+)/(.+)$', 1) AS site_id,
           regexp_extract(path, '^.*?/sites/([^/]+)/(.+)$', 2) AS rel_path
    FROM folder_listing
    WHERE regexp_matches(path, '^.*?/sites/[^/]+/.+$')
),
candidates AS (
    SELECT site_id, min(path) AS production_path, count(*) AS n_candidates
    FROM files
    WHERE rel_path NOT LIKE '%/%'
      AND suffix(rel_path, '.csv')
      AND {_EXCLUDED}
    GROUP BY site_id
)
SELECT s.site_id, c.production_path, coalesce(c.n_candidates, 0) AS n_candidates
FROM (SELECT DISTINCT site_id FROM files) s
LEFT JOIN candidates c USING (site_id)
"""
