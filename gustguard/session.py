"""Session helpers: recommended Spark settings and a shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a fleet run relies on: exact UTC wall clock for NTZ parsing, AQE for
# runtime re-planning (coalescing, skew splitting and size-checked broadcasts,
# within Spark's default broadcast threshold).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app: str = "gustguard", **conf) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app).config("spark.ui.enabled", "false")
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    It is read from the session; a cluster is expected to set it. The same
    folder is registered for ``DataFrame.checkpoint``.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared checkpoint folder.

    Tables that many later plans reuse (normalised production, resolved
    weather, routes, forest labels) are written once instead of being
    recomputed in every branch, and reading them back cuts the lineage, so a
    lost executor recomputes from the written files, not from the raw inputs.
    A written table is used rather than ``DataFrame.checkpoint``, which would
    compute the plan twice and store Java-serialised rows. The tables stay
    after the run: whoever owns the checkpoint folder expires its old content.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffled(df: DataFrame) -> DataFrame:
    """``df``, which grows with the readings, as one side of a join: both sides are dealt out by key.

    A Parquet table of times and readings takes up to fifty times more memory than
    disk. Spark goes by the size on disk, and would gather such a table on the driver
    and copy it to all executors.
    """
    return df.hint("merge")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder, unique to this call."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)
