"""Isolation forests fitted per group (site) and scored across the cluster.

Follows Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008): each tree is grown
on ``min(max_samples, n)`` rows drawn without replacement, to a depth limit of
``ceil(log2(sample size))``; a node splits on a random non-constant feature at
a uniform value between its minimum and maximum. A row's path length is the
depth of its leaf plus ``c(leaf size)``; ``score = 2 ** (-mean path / c(sample size))``.
Rows scoring strictly above the group's linearly interpolated
``1 - contamination`` quantile are anomalies.

Distribution:

* **sample** - the rows of a group are numbered by their key and each tree draws
  distinct numbers from the whole range. Numbers follow from counts of rows in
  hash buckets, so a large group is cut into parts of about ``PART_ROWS`` rows,
  each of which keeps the rows that some tree drew from it.
* **fit** - ``applyInArrow`` per group on the drawn rows alone, at most
  ``trees * max_samples``; all trees grow together, level by level. The random draws
  are seeded by (seed, group), so the forest is the same for any partitioning
  and every run.
* **score** - rows are cut into chunks of at most ``chunk_rows``; the packed
  forest of a group is copied to each of its chunks and both are co-grouped,
  so a very large group is scored by many tasks.
* **threshold** - counts of scores in narrow bins lead to the exact quantile.

An error while a group's trees are grown or its rows are scored becomes a row that
names the group; ``failed_groups`` lists them and all other groups go on.
"""

from __future__ import annotations

import math
import sys
import zlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from gustguard.session import materialize

# The fitting and scoring helpers below run inside Python workers; they are
# shipped by value so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EULER = 0.5772156649

NODE_SCHEMA = T.StructType([
    T.StructField("group_key", T.StringType()),
    T.StructField("tree", T.IntegerType()),
    T.StructField("node", T.IntegerType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("feature", T.IntegerType()),
    T.StructField("split", T.DoubleType()),
    T.StructField("left", T.IntegerType()),
    T.StructField("right", T.IntegerType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("sample_size", T.IntegerType()),
    T.StructField("error", T.StringType()),
])


def average_path(m) -> np.ndarray:
    """c(m): mean path length of an unsuccessful search in a binary tree of m rows."""
    m = np.asarray(m, dtype=np.float64)
    out = np.zeros_like(m)
    big = m > 2
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER) - 2.0 * (m[big] - 1.0) / m[big]
    out[m == 2] = 1.0
    return out


def _grow_trees(x: np.ndarray, rows: np.ndarray, trees: np.ndarray, rng: np.random.Generator, limit: int) -> dict[str, np.ndarray]:
    """The nodes of all isolation trees; ``rows`` are positions in ``x`` and ``trees`` the tree of each, in rising order.

    Nodes are numbered as in a heap: those below node i are 2i + 1 and 2i + 2.
    """
    found = []
    starts = np.flatnonzero(np.diff(trees, prepend=-1))
    tree, node = trees[starts], np.zeros(len(starts), dtype=np.int64)
    for depth in range(limit + 1):
        if not len(starts):
            break
        sizes = np.diff(starts, append=len(rows))
        values = x[rows]
        lo, hi = np.minimum.reduceat(values, starts), np.maximum.reduceat(values, starts)
        usable = hi > lo
        inner = usable.any(axis=1) & (depth < limit)
        pick, share = rng.random((2, len(starts)))
        nth = (pick * usable.sum(axis=1)).astype(np.int64) + 1
        feature = np.argmax(usable.cumsum(axis=1) == nth[:, None], axis=1)
        at = np.arange(len(starts))
        low, high = lo[at, feature], hi[at, feature]
        # Weighed ends, as the difference of two very large readings could overflow; both sides get rows.
        split = np.clip(low * (1 - share) + high * share, np.nextafter(low, np.inf), high)
        found.append({
            "tree": tree, "node": node, "depth": np.full(len(starts), depth), "feature": np.where(inner, feature, -1),
            "split": np.where(inner, split, np.nan), "left": np.where(inner, 2 * node + 1, -1), "right": np.where(inner, 2 * node + 2, -1), "size": sizes,
        })
        owner = np.repeat(at, sizes)
        stays = inner[owner]
        owner, rows, values = owner[stays], rows[stays], values[stays]
        child = 2 * owner + (values[np.arange(len(rows)), feature[owner]] >= split[owner])
        # Small numbers sort in linear time.
        order = np.argsort(child.astype(np.min_scalar_type(2 * len(starts))), kind="stable")
        rows, child = rows[order], child[order]
        starts = np.flatnonzero(np.diff(child, prepend=-1))
        above, side = np.divmod(child[starts], 2)
        tree, node = tree[above], 2 * node[above] + 1 + side
    return {name: np.concatenate([level[name] for level in found]) for name in found[0]}


NUMBERING_BUCKETS = 256
# Rows of a group that one task numbers and draws from.
PART_ROWS = 200_000
# Scores lie between 0 and 1.
SCORE_BINS = 4096


def _random(seed: int, key: str, tree: int) -> np.random.Generator:
    return np.random.default_rng([int(seed), zlib.crc32(key.encode("utf-8")), tree])


def make_drawer(row_key: list[str], feature_cols: list[str], trees: int, max_samples: int, seed: int):
    """Keeps the rows that a tree draws from one part of a group, with the list of those trees."""
    def draw(part: pa.Table) -> pa.Table:
        key, first, n = (part[c][0].as_py() for c in ("group_key", "first", "n"))
        size = min(max_samples, n)
        picks = np.concatenate([_random(seed, key, t).choice(n, size=size, replace=False) for t in range(trees)]) - first
        mine = np.flatnonzero((picks >= 0) & (picks < part.num_rows))
        mine = mine[np.argsort(picks[mine], kind="stable")]
        places, offsets = np.unique(picks[mine], return_index=True)
        lists = pa.ListArray.from_arrays(pa.array(np.append(offsets, len(mine)), pa.int32()), pa.array(mine // size, pa.int32()))
        in_order = part.sort_by([(c, "ascending") for c in ("bucket", *row_key, *feature_cols)])
        return in_order.take(pa.array(places)).select(["group_key", *row_key, *feature_cols]).append_column("trees", lists)

    return draw


def _failure(schema: pa.Schema, key: str, error: Exception) -> pa.Table:
    """One row that is empty but for the group and what went wrong."""
    known = {"group_key": key, "error": f"{type(error).__name__}: {error}"}
    return pa.table({f.name: pa.array([known.get(f.name)], f.type) for f in schema}, schema=schema)


def _matrix(rows: pa.Table, columns: list[str]) -> np.ndarray:
    return np.column_stack([rows[c].to_numpy().astype(np.float64) for c in columns])


def make_fitter(feature_cols: list[str], seed: int):
    schema = to_arrow_schema(NODE_SCHEMA)

    def fit(rows: pa.Table) -> pa.Table:
        key = rows["group_key"][0].as_py()
        try:
            return grow(key, rows)
        except Exception as error:
            return _failure(schema, key, error)

    def grow(key: str, rows: pa.Table) -> pa.Table:
        drawn = rows["trees"].combine_chunks()
        trees = drawn.flatten().to_numpy()
        order = np.argsort(trees, kind="stable")
        places = np.repeat(np.arange(rows.num_rows), drawn.value_lengths().to_numpy())[order]
        size = int(np.count_nonzero(trees == 0))
        # The draw of the rows used the generators without this offset.
        nodes = _grow_trees(_matrix(rows, feature_cols), places, trees[order], _random(seed + 1, key, 0), math.ceil(math.log2(size)))
        known = nodes | {"group_key": np.full(len(nodes["tree"]), key, dtype=object), "sample_size": np.full(len(nodes["tree"]), size)}
        return pa.table({f.name: pa.array(known[f.name], f.type) if f.name in known else pa.nulls(len(nodes["tree"]), f.type) for f in schema}, schema=schema)

    return fit


def _drawn_rows(
    features: DataFrame, group: str, row_key: list[str], feature_cols: list[str], trees: int, max_samples: int, seed: int
) -> DataFrame:
    """``group_key``, row key, features and ``trees``: each row that a tree draws, once, with all trees that drew it."""
    finite = [F.abs(F.col(c)) < F.lit(float("inf")) for c in feature_cols]
    rows = features.where(reduce(lambda x, y: x & y, finite)).select(
        F.col(group).cast("string").alias("group_key"),
        F.pmod(F.xxhash64(*row_key), F.lit(NUMBERING_BUCKETS)).alias("bucket"),
        *row_key,
        *feature_cols,
    )
    counts = rows.groupBy("group_key", "bucket").agg(F.count("*").alias("size"))
    whole = Window.partitionBy("group_key")
    firsts = counts.withColumn("first", F.sum("size").over(whole.orderBy("bucket")) - F.col("size")).withColumn("n", F.sum("size").over(whole))
    parts = firsts.groupBy("group_key", "n", F.floor(F.col("first") / PART_ROWS).alias("part")).agg(
        F.min("bucket").alias("low"), F.max("bucket").alias("high"), F.min("first").alias("first")
    )
    # Stored first, so Spark knows how small it is.
    parts = materialize(parts, "sample-parts")
    placed = rows.join(parts, "group_key").where(F.col("bucket").between(F.col("low"), F.col("high"))).drop("low", "high")
    kept = placed.select("group_key", *row_key, *feature_cols).schema.add("trees", T.ArrayType(T.IntegerType()))
    return placed.groupBy("group_key", "part").applyInArrow(make_drawer(row_key, feature_cols, trees, max_samples, seed), kept)


def draw_samples(
    features: DataFrame, group: str, row_key: list[str], feature_cols: list[str], trees: int, max_samples: int, seed: int
) -> DataFrame:
    """``group_key, tree``, row key and features: ``min(max_samples, n)`` distinct rows of the whole group for each tree.

    Rows with a null, NaN or infinite feature take no part.
    """
    drawn = _drawn_rows(features, group, row_key, feature_cols, trees, max_samples, seed)
    return drawn.select("group_key", F.explode("trees").alias("tree"), *row_key, *feature_cols)


def _spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal groups over all shuffle partitions: small rows that need much work must not be coalesced into few tasks."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def fit_forest(
    features: DataFrame, group: str, row_key: list[str], feature_cols: list[str],
    trees: int, max_samples: int, seed: int,
) -> DataFrame:
    """Fit one forest per group; returns the stored node table (NODE_SCHEMA, group_key = group value)."""
    drawn = _drawn_rows(features, group, row_key, feature_cols, trees, max_samples, seed)
    return materialize(_spread(drawn, "group_key").groupBy("group_key").applyInArrow(make_fitter(feature_cols, seed), NODE_SCHEMA), "forest")


def pack_forest(nodes: DataFrame) -> DataFrame:
    """One row per group with the forest as an array ordered by (tree, node); failed groups have none."""
    node = F.struct("tree", "node", "feature", "split", "left", "right", "depth", "size")
    packed = nodes.groupBy("group_key").agg(
        F.sort_array(F.collect_list(node)).alias("nodes"),
        F.first("sample_size").alias("sample_size"),
        F.count("error").alias("errors"),
    )
    return packed.where("errors = 0").drop("errors")


def _levels(forest: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature and split of each tree's inner places, and the path length at its lowest ones, as complete trees.

    A leaf above the lowest level stands at every place below it.
    """
    nodes = forest["nodes"].combine_chunks().flatten()
    column = lambda name: nodes.field(name).to_numpy(zero_copy_only=False)
    tree, node, leaf = column("tree").astype(np.int64), column("node"), column("feature") < 0
    # The nodes are ordered by tree and number.
    span = int(node.max()) + 1
    code = tree * span + node
    below = lambda side: np.where(leaf, np.arange(len(tree)), np.searchsorted(code, tree * span + column(side)))
    left, right = below("left"), below("right")
    level = np.flatnonzero(np.diff(tree, prepend=-1))[:, None]
    inner = []
    for _ in range(int(column("depth").max())):
        inner.append(level)
        level = np.stack([left[level], right[level]], axis=2).reshape(len(level), -1)
    inner = np.concatenate(inner, axis=1) if inner else level[:, :0]
    return np.where(leaf, 0, column("feature"))[inner], column("split")[inner], (column("depth") + average_path(column("size")))[level]


def make_scorer(feature_cols: list[str], key_cols: list[str], schema: pa.Schema, batch: int = 16_384):
    def score(rows: pa.Table, forest: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return schema.empty_table()
        key = rows["group_key"][0].as_py()
        try:
            scores = walk(key, rows, forest) if forest.num_rows else None
        except Exception as error:
            return _failure(schema, key, error)
        known = {c: rows[c] for c in ("group_key", *key_cols)} | ({} if scores is None else {"score": pa.array(scores)})
        return pa.table({f.name: known[f.name].cast(f.type) if f.name in known else pa.nulls(rows.num_rows, f.type) for f in schema}, schema=schema)

    def walk(key: str, rows: pa.Table, forest: pa.Table) -> np.ndarray:
        feature, split, length = _levels(forest)
        depth, inner = length.shape[1].bit_length() - 1, feature.shape[1]
        x = _matrix(rows, feature_cols)
        total = np.zeros(len(x))
        for start in range(0, len(x), batch):
            flat = np.ascontiguousarray(x[start:start + batch]).ravel()
            firsts = np.arange(0, len(flat), len(feature_cols))
            for f, s, lengths in zip(feature, split, length):
                at = np.zeros(len(firsts), dtype=np.int64)
                for _ in range(depth):
                    goes_left = flat[firsts + f[at]] < s[at]
                    at = 2 * at + 2 - goes_left
                total[start:start + batch] += lengths[at - inner]
        c_psi = float(average_path(np.array([forest["sample_size"][0].as_py()]))[0])
        return np.power(2.0, -total / len(feature) / c_psi) if c_psi > 0 else np.full(len(x), 0.5)

    return score


def score_forest(
    features: DataFrame, packed: DataFrame, group: str, row_key: list[str], feature_cols: list[str],
    chunk_rows: int, schema: str,
) -> DataFrame:
    """Score every row by its group's forest; ``schema`` describes group_key, row_key, score and error."""
    counts = features.groupBy(group).agg(F.count("*").alias("_n")).select(
        F.col(group).cast("string").alias("group_key"),
        F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(chunk_rows))).cast("int").alias("_chunks"),
    )
    # One row for each group, unlike the forests, which must never be gathered in one place.
    counts = F.broadcast(counts)
    rows = features.select(F.col(group).cast("string").alias("group_key"), *row_key, *feature_cols).join(
        counts, "group_key"
    )
    rows = rows.withColumn("_chunk", F.pmod(F.xxhash64(*[F.col(c) for c in row_key]), F.col("_chunks")).cast("int")).drop("_chunks")
    copies = packed.join(counts, "group_key").withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1))).drop("_chunks")
    scorer = make_scorer(feature_cols, row_key, to_arrow_schema(T.StructType.fromDDL(schema)))
    return (
        _spread(rows, "group_key", "_chunk")
        .groupBy("group_key", "_chunk")
        .cogroup(_spread(copies, "group_key", "_chunk").groupBy("group_key", "_chunk"))
        .applyInArrow(scorer, schema)
    )


def scores_near_quantile(scored: DataFrame, q: float) -> DataFrame:
    """Counts ``c`` of the distinct scores in the bins that hold the two scores around the quantile's rank.

    ``pos`` is the rank, from 0, and ``before`` the number of rows in lower bins.
    """
    binned = scored.where(F.col("score").isNotNull()).select("group_key", "score", F.floor(F.col("score") * SCORE_BINS).alias("bin"))
    whole = Window.partitionBy("group_key")
    sizes = binned.groupBy("group_key", "bin").agg(F.count("*").alias("size"))
    bins = sizes.withColumn("end", F.sum("size").over(whole.orderBy("bin"))).withColumn("pos", F.lit(q) * (F.sum("size").over(whole) - 1))
    before = F.col("end") - F.col("size")
    holds = lambda rank: (before <= rank) & (F.col("end") > rank)
    near = bins.where(holds(F.floor("pos")) | holds(F.ceil("pos"))).select("group_key", "bin", "pos", before.alias("before"))
    # At most two rows for each group.
    return binned.join(F.broadcast(near), ["group_key", "bin"]).groupBy("group_key", "bin", "score").agg(
        F.count("*").alias("c"), F.first("pos").alias("pos"), F.first("before").alias("before")
    )


def quantile_threshold(scored: DataFrame, q: float) -> DataFrame:
    """Exact linearly interpolated quantile of ``score`` per group_key.

    Only the scores near the quantile are put in order, so no task sorts a large group.
    """
    running = F.sum("c").over(Window.partitionBy("group_key", "bin").orderBy("score"))
    ranked = scores_near_quantile(scored, q).withColumn("upto", F.col("before") + running)
    at = lambda rank: F.min(F.when(F.col("upto") > rank, F.col("score")))
    found = ranked.groupBy("group_key").agg(F.first("pos").alias("pos"), at(F.floor("pos")).alias("lo"), at(F.ceil("pos")).alias("hi"))
    return found.select("group_key", (F.col("lo") + (F.col("pos") - F.floor("pos")) * (F.col("hi") - F.col("lo"))).alias("threshold"))


def store_scores(
    features: DataFrame, nodes: DataFrame, group: str, row_key: list[str], feature_cols: list[str],
    chunk_rows: int, key_schema: str,
) -> DataFrame:
    """``group_key``, row key, ``score`` and ``error`` of each row; written, as both thresholds and labels read them."""
    schema = f"group_key string, {key_schema}, score double, error string"
    return materialize(score_forest(features, pack_forest(nodes), group, row_key, feature_cols, chunk_rows, schema), "scores")


def failed_groups(nodes: DataFrame, scored: DataFrame) -> DataFrame:
    """``group_key, error``: one row for each group whose fit or scoring raised an error."""
    errors = nodes.select("group_key", "error").union(scored.select("group_key", "error"))
    return errors.where("error is not null").groupBy("group_key").agg(F.min("error").alias("error"))


def label_scores(scored: DataFrame, thresholds: DataFrame, group: str, row_key: list[str]) -> DataFrame:
    """group, row_key, score and is_anomaly: whether a row scores strictly above its group's threshold."""
    return scored.where("error is null").join(thresholds, "group_key", "left").select(
        F.col("group_key").alias(group), *row_key, "score",
        F.coalesce(F.col("score") > F.col("threshold"), F.lit(False)).alias("is_anomaly"),
    )


def label_anomalies(
    features: DataFrame, nodes: DataFrame, group: str, row_key: list[str], feature_cols: list[str],
    contamination: float, chunk_rows: int, key_schema: str,
) -> DataFrame:
    """group, row_key, score and is_anomaly of each row, by the fitted ``nodes``."""
    scored = store_scores(features, nodes, group, row_key, feature_cols, chunk_rows, key_schema)
    return label_scores(scored, quantile_threshold(scored, 1.0 - contamination), group, row_key)
