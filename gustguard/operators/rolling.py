"""Row-count rolling frames over each site's series, split into bounded blocks.

The micro tests use frames that count rows, not time: a centred frame of 30
rows before, the row and 29 after, and a trailing frame of the row and the 59
before. A site-wide window would make each site one task, and one site may
hold a large share of all readings. Instead:

1. per-(site, hour) counts and their running sum tell which positions in the
   site's time order each hour holds;
2. positions are cut into blocks of ``block_rows``, and each block gets the hours
   that hold its rows or that its frames reach, so only a site with more rows
   than a block has any row twice;
3. each (site, block) is one Arrow table, whose frames numpy evaluates together;
   only the block's own rows are kept.

Rows removed from a sequence (macro rows) are handled by adding the flag to
the group keys: they form their own sequence, whose statistics are discarded.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from gustguard.functions.timeparts import floor_hour
from gustguard.session import materialize, shuffled

# The frames are evaluated inside Python workers; their code is shipped by value,
# so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def sequence_positions(df: DataFrame, keys: list[str], order: str = "ts") -> DataFrame:
    """Add ``seq``: the row's 0-based position within its ``keys`` group in ``order``.

    ``order`` must be unique within a group.
    """
    bucketed = df.withColumn("_bucket", floor_hour(F.col(order)))
    counts = bucketed.groupBy(*keys, "_bucket").agg(F.count("*").alias("_n"))
    running = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys, "_bucket").orderBy(order)
    return (
        bucketed.join(shuffled(offsets), [*keys, "_bucket"])
        .withColumn("seq", F.col("_offset") + F.row_number().over(within) - 1)
        .drop("_bucket", "_offset")
    )


def _frame_stats(x: np.ndarray, width: int, batch: int = 4096) -> tuple[np.ndarray, np.ndarray]:
    """Mean and sample std of each ``width`` consecutive values, by the place of the first; NaN unless all are finite."""
    frames = max(0, len(x) - width + 1)
    mean, std = np.full(frames, np.nan), np.full(frames, np.nan)
    x = np.where(np.isfinite(x), x, np.nan)
    for start in range(0, frames, batch):
        stop = min(start + batch, frames)
        # Distances from the first value, so that equal values have a std of exactly 0.
        first, total, away, squares = x[start:stop], *np.zeros((3, stop - start))
        for k in range(width):
            total += x[start + k:stop + k]
            away += x[start + k:stop + k] - first
        middle = away / width
        for k in range(width):
            squares += (x[start + k:stop + k] - first - middle) ** 2
        mean[start:stop] = total / width
        std[start:stop] = np.sqrt(squares / (width - 1)) if width > 1 else np.nan
    return mean, std


def _make_roller(value: str, order: str, window: int, frozen_window: int, block_rows: int, schema: pa.Schema):
    def placed(stats: np.ndarray, first: int, n: int) -> np.ndarray:
        out = np.full(n, np.nan)
        out[first:first + len(stats)] = stats
        return out

    def roll(rows: pa.Table) -> pa.Table:
        n, block = rows.num_rows, rows["_block"][0].as_py()
        places = np.argsort(rows[order].cast(pa.int64()).to_numpy(), kind="stable")
        x = rows[value].to_numpy().astype(np.float64)[places]
        mean, std = _frame_stats(x, window)
        trailing = std if frozen_window == window else _frame_stats(x, frozen_window)[1]
        seq = rows["_first"][0].as_py() + np.arange(n)
        known = {
            "seq": seq, "roll_mean": placed(mean, window // 2, n), "roll_std": placed(std, window // 2, n),
            "trailing_std": placed(trailing, frozen_window - 1, n),
        }
        own = np.flatnonzero(seq // block_rows == block)
        kept = rows.take(pa.array(places[own]))
        columns = {f.name: pa.array(known[f.name][own], f.type, from_pandas=True) if f.name in known else kept[f.name] for f in schema}
        return pa.table(columns, schema=schema)

    return roll


def _blocks(df: DataFrame, keys: list[str], order: str, block_rows: int, before: int, after: int) -> DataFrame:
    """keys, ``_block``, ``_from``, ``_to``, ``_first``: the hours that each block needs, and the position of their first row."""
    counts = df.groupBy(*keys, floor_hour(F.col(order)).alias("_hour")).agg(F.count("*").alias("_n"))
    end = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_hour"))
    hours = counts.withColumn("_end", end).withColumn("_first", F.col("_end") - F.col("_n"))
    lowest = F.greatest(F.lit(0), F.floor((F.col("_first") - after) / block_rows))
    needing = F.sequence(lowest, F.floor((F.col("_end") - 1 + before) / block_rows))
    return hours.withColumn("_block", F.explode(needing)).groupBy(*keys, "_block").agg(
        F.min("_hour").alias("_from"), (F.max("_hour") + F.expr("INTERVAL 1 HOUR")).alias("_to"), F.min("_first").alias("_first")
    )


def rolling_stats(
    df: DataFrame,
    value: str = "mw",
    window: int = 60,
    frozen_window: int = 60,
    block_rows: int = 200_000,
    keys: tuple[str, ...] = ("site_id",),
    order: str = "ts",
) -> DataFrame:
    """Add seq, roll_mean, roll_std (centred frame) and trailing_std (trailing frame).

    Frames run over each ``keys`` group in ``order``. A statistic exists only
    when its frame has ``window`` rows, all with a finite value; std is the
    sample std. Every input row is kept.
    """
    before, after = window // 2, (window - 1) // 2
    back = frozen_window - 1
    need_before, need_after = max(before, back), after
    if block_rows <= need_before + need_after:
        raise ValueError("block_rows must exceed the frame reach")

    keys = list(keys)
    # One row for each block. Stored first, so Spark knows how small it is.
    blocks = materialize(_blocks(df, keys, order, block_rows, need_before, need_after), "blocks")
    placed = df.join(blocks, keys).where((F.col(order) >= F.col("_from")) & (F.col(order) < F.col("_to"))).drop("_from", "_to")
    schema = df.select(*keys, *[c for c in df.columns if c not in keys]).schema
    schema = schema.add("seq", "long").add("roll_mean", "double").add("roll_std", "double").add("trailing_std", "double")
    roller = _make_roller(value, order, window, frozen_window, block_rows, to_arrow_schema(schema))
    return placed.groupBy(*keys, "_block").applyInArrow(roller, schema)
