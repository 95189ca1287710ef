"""Listing jobs against their reference SQL run in DuckDB."""

import duckdb
import pytest

from gustguard import jobs
from gustguard.sources import listing


def _duckdb(folder, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW folder_listing AS SELECT * FROM read_parquet('{folder}/folder_listing.parquet')")
    return con.execute(sql).fetchdf()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, sql, key",
    [
        (jobs.discover_sites, listing.DISCOVER_SITES_SQL, "site_id"),
        (jobs.select_production_file, listing.SELECT_PRODUCTION_FILE_SQL, "site_id"),
    ],
)
def test_listing_job_matches_sql(spark, data_root, scale, job, sql, key):
    folder = str(data_root / scale)
    got = job(spark, folder).toPandas().sort_values(key).reset_index(drop=True)
    want = _duckdb(folder, sql).sort_values(key).reset_index(drop=True)
    assert list(got.columns) == list(want.columns)
    assert got.astype(str).values.tolist() == want.astype(str).values.tolist()
