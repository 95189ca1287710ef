"""Reproducible shuffle into shards: a Feistel permutation of global row numbers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# One task sorts a bucket's rows, so a bucket holds a small part of even a very large corpus.
NUMBERING_BUCKETS = 1 << 16
_ROUNDS = 4


def permute(rows: np.ndarray, total: int, seed: int) -> np.ndarray:
    """A permutation of 0..total-1, applied to ``rows``.

    A balanced Feistel network permutes the smallest even-width bit range that
    holds ``total``. Values that leave the range walk on along their cycle
    until they are back in it, which keeps the map one-to-one.
    """
    half = max(1, (max(int(total) - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    out = rows.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> np.uint64(half), out[walking] & mask
        for turn in range(_ROUNDS):
            key = np.uint64((seed * 0x9E3779B97F4A7C15 + turn * 0xD1B54A32D192ED03) % 2**64)
            mixed = (right + key) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[walking] = (left << np.uint64(half)) | right
        walking = walking[out[walking] >= total]
    return out.astype(np.int64)


def row_identity() -> Column:
    """What numbers a row unless the caller names something else: doc_id and text."""
    return F.xxhash64(F.col("doc_id"), F.coalesce("text", F.lit("")))


def assign_shards(docs: DataFrame, shards: int, seed: int = 17, identity: Column | None = None) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``; existing columns of these names give way.

    Rows get global numbers from their ``identity`` alone (a hash bucket, then
    the order inside it), so reruns and retried tasks agree whatever the partitions
    are. Position p of the permuted order is slot p div ``shards`` of shard
    p mod ``shards``: shard sizes differ by at most one row and slots have no
    gaps. ``identity`` is a long, by default a hash of ``doc_id`` and ``text``,
    which may be null or repeated; rows equal in it get different positions.
    All columns travel with their row, so callers drop what they don't need.
    An empty table stays empty.
    """
    digest = row_identity() if identity is None else identity
    bucket = F.pmod(digest, F.lit(NUMBERING_BUCKETS)).cast("int")
    base = docs.drop("shard", "slot")
    # One row for each of at most NUMBERING_BUCKETS buckets, so it may be broadcast.
    counts = base.select(bucket.alias("bucket")).groupBy("bucket").agg(F.count("*").alias("n"))
    in_order = Window.partitionBy(F.lit(0)).orderBy("bucket")
    firsts = counts.select(
        "bucket",
        (F.sum("n").over(in_order) - F.col("n")).alias("first"),
        F.sum("n").over(Window.partitionBy(F.lit(0))).alias("total"),
    )
    packed = base.select(
        F.struct(*[base[f"`{c}`"] for c in base.columns]).alias("doc"), bucket.alias("bucket"), digest.alias("digest")
    )
    within = Window.partitionBy("bucket").orderBy("digest")
    numbered = packed.withColumn("place", F.row_number().over(within)).join(F.broadcast(firsts), "bucket")

    @F.pandas_udf("long")
    def position(row: pd.Series, total: pd.Series) -> pd.Series:
        return pd.Series(permute(row.to_numpy(), int(total.iloc[0]), seed) if len(row) else [], dtype="int64")

    placed = numbered.select("doc", position(F.col("first") + F.col("place") - 1, "total").alias("position"))
    return placed.select(
        "doc.*",
        (F.col("position") % shards).cast("int").alias("shard"),
        F.floor(F.col("position") / shards).cast("long").alias("slot"),
    )
