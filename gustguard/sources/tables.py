"""Raw input tables of a fleet run, read from one folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("folder_listing", "csv_lines", "park_info_json", "nwp_snapshots")


# Hash keys used to spread a table whose scan yields fewer splits than the
# cluster has cores (one small file, one row group). Large inputs are split by
# the scan itself and are left alone.
SPREAD_KEYS = {
    "csv_lines": ("path", "line_no"),
    "nwp_snapshots": ("source_file", "time_key"),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    keys = SPREAD_KEYS.get(name)
    if keys:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores, *keys)
    return df
