"""Whitening of integer vectors, in which each distinct vector is fitted with its multiplicity and whitened once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustguard.session import materialize

# A vector is common if it makes up more than one in this many rows, so there are fewer common ones.
COMMON = 1000
_RESULT = "copies long, first_key long, second_key long, deviation long, whitened array<double>"


def grid_vector(entries: Column, scale: int = 1024, offset: int = 100_000) -> Column:
    """``floor(scale * entry) + offset`` of each entry, as longs.

    The result is null if the vector is null or if an entry is null, NaN, infinite
    or so large that doubles hold no exact integers of its size.
    """
    fits = F.forall(entries, lambda c: F.coalesce(F.abs(c.cast("double")) * scale < 2.0**53, F.lit(False)))
    # The inner condition also guards entries that are computed before the outer one is known.
    return F.when(fits, F.transform(entries, lambda c: F.floor(c.cast("double") * scale) + offset))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)


def _weighted_products(batches: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Sum of weight times each vector's outer product with itself, one row of the matrix at a time."""
    total = 0
    for centred, weights in batches:
        total = total + (centred * weights[:, None]).T @ centred
    if np.ndim(total):
        yield pa.record_batch({"i": pa.array(range(len(total)), pa.int32()), "products": pa.array(list(total), pa.list_(pa.float64()))})


def _collect_matrix(partial: DataFrame, size: int) -> np.ndarray:
    """The sum of all tasks' matrices; only ``size`` squared numbers reach the driver."""
    cells = partial.select("i", F.posexplode("products").alias("j", "product")).groupBy("i", "j").agg(F.sum("product").alias("product"))
    matrix = np.zeros((size, size))
    for cell in cells.collect():
        matrix[cell.i, cell.j] = cell["product"]
    return matrix


def _keys(x: str) -> list[Column]:
    """128 hash bits that stand for a vector, so that the join need not move whole vectors."""
    return [F.xxhash64(x).alias("first_key"), F.xxhash64(F.lit(1), x).alias("second_key")]


def whiten(vectors: DataFrame, components: int = 8, weigh_copies: bool = True) -> DataFrame:
    """``vec_id, n, deviation, whitened, explained, identity_error`` for each row of ``vectors`` (``vec_id, x``).

    ``x`` holds longs. The fit counts each distinct vector as often as it occurs
    or, without ``weigh_copies``, once; ``n`` is the sum of these weights. The
    covariance V (divisor n) gives unit eigenvectors by falling eigenvalue.
    ``whitened`` holds the centred vector's projections on the first ones, each
    over the root of its eigenvalue, and ``explained`` the eigenvalues' shares of
    V's trace. Directions without variance are left out, so equal vectors get
    empty arrays. ``deviation`` is the exact sum of ``(n * x - S) ** 2`` over the
    dimensions, S being the weighted sums; it is null if a long can't hold it.
    ``identity_error`` is the largest difference between the whitened vectors'
    covariance and the identity.

    Rows with a null ``x`` are dropped, and so are vectors that don't have the
    commonest length (of equally common ones, the greatest). Rows may repeat. An
    empty table gives an empty result.
    """
    known = vectors.select("vec_id", "x").where("x is not null")
    distinct = materialize(known.groupBy("x").agg(F.count("*").alias("copies")), "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("size")).agg(F.sum("copies").alias("rows"), F.count("*").alias("distinct"))
    common = lengths.orderBy(F.desc("rows"), F.desc("size")).first()
    size, rows = (common.size, common.rows) if common else (0, 0)
    n = rows if weigh_copies or not common else common.distinct
    fitted = distinct.where(F.size("x") == size).withColumn("weight", F.col("copies") if weigh_copies else F.lit(1).cast("long"))

    # Decimals, as a long may not hold the sum of many large entries.
    entry = F.col("entry").cast("decimal(20,0)") * F.col("weight").cast("decimal(18,0)")
    sums = fitted.select("weight", F.posexplode("x").alias("i", "entry")).groupBy("i").agg(F.sum(entry).alias("total"))
    totals = [int(r.total) for r in sums.orderBy("i").collect()]
    mean = np.array([total / n for total in totals])

    def covariance_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _weighted_products((_matrix(b["x"], size) - mean, b["weight"].to_numpy()) for b in batches if len(b))

    parts = "i int, products array<double>"
    variance = _collect_matrix(fitted.select("x", "weight").mapInArrow(covariance_parts, parts), size) / max(n, 1)
    values, directions = np.linalg.eigh(variance) if size else (np.empty(0), np.empty((0, 0)))
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > size * np.finfo(float).eps * max(values.max(initial=0), 0)]
    scaled = directions[:, order] / np.sqrt(values[order])
    wrapped = np.array([total % 2**64 for total in totals], np.uint64)

    def whiten_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch["x"], size)
            # Modulo 2 ** 64 this is exact whenever the true sum fits.
            apart = x.astype(np.uint64) * np.uint64(n % 2**64) - wrapped
            deviation = (apart * apart).sum(1, dtype=np.uint64).view(np.int64)
            about = (((x - mean) * n) ** 2).sum(1)
            whitened = (x - mean) @ scaled
            yield pa.record_batch({
                **{c: batch[c] for c in ("copies", "first_key", "second_key")},
                "deviation": pa.array(deviation, mask=(deviation < 0) | (about > 1.001 * 2.0**63)),
                "whitened": pa.array(list(whitened), pa.list_(pa.float64())),
            })

    done = materialize(fitted.select("copies", *_keys("x"), "x").mapInArrow(whiten_batch, _RESULT), "whitened-vectors")

    def spread_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Whitened vectors are centred already.
        weights = lambda b: b["copies"].to_numpy() if weigh_copies else np.ones(len(b))
        return _weighted_products((_matrix(b["whitened"], len(order)), weights(b)) for b in batches if len(b))

    error = None
    if len(order):
        spread = _collect_matrix(done.select("copies", "whitened").mapInArrow(spread_parts, parts), len(order)) / n
        error = float(np.abs(spread - np.eye(len(order))).max())

    # The rows of a common vector are dealt over several copies of its result.
    slices = F.ceil(F.col("copies") * COMMON / F.lit(max(rows, 1))).cast("int")
    keys = ["first_key", "second_key"]
    commonest = done.where(slices > 1).select(*keys, slices.alias("slices"))
    asked = known.select("vec_id", *_keys("x")).join(F.broadcast(commonest), keys, "left")
    asked = asked.select("vec_id", *keys, F.pmod(F.xxhash64("vec_id"), F.coalesce("slices", F.lit(1))).cast("int").alias("slice"))
    answers = done.withColumn("slice", F.explode(F.sequence(F.lit(0), slices - 1)))
    shares = F.array(*[F.lit(float(v / np.trace(variance))) for v in values[order]]).cast("array<double>")
    return asked.join(answers, [*keys, "slice"]).select(
        "vec_id",
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares.alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
