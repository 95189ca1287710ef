"""SimHash near-duplicates, linked through Burkhard-Keller trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustguard.llm.components import connected_components
from gustguard.session import materialize

HASH_SEED = 42
# A tree holds at most about this many fingerprints; larger shards become several trees.
TREE_SIZE = 8192
_VOTE_ROWS = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """64-bit SimHash: a bit is set if more than half of all shingle hashes set it.

    Words are runs between ASCII white space after lower-casing A-Z. A text of
    fewer than ``shingle`` words is one shingle; without words it gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    count = max(1, len(words) - shingle + 1)
    votes = np.zeros(64, np.int64)
    for start in range(0, count, _VOTE_ROWS):
        part = words[start : start + _VOTE_ROWS + shingle - 1]
        grams = zip(*(part[i:] for i in range(shingle))) if count > 1 or len(words) == shingle else [part]
        hashes = np.array([digest(b" ".join(gram), HASH_SEED) for gram in grams], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > count).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, a ``digest`` of the text and its ``fingerprint`` (the 64 bits as a signed long).

    Null text has the digest and fingerprint of an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py() or b"", shingle) for t in batch["text"]], np.uint64)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "digest": batch["digest"], "fingerprint": pa.array(prints.view(np.int64))}
            )

    return docs.select("doc_id", text_digest().alias("digest"), F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, digest long, fingerprint long"
    )


def text_digest() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def tree_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Enough pairs within ``radius`` bits to connect all that such pairs connect.

    The fingerprints form a BK-tree: a node's children are keyed by their
    distance to it, and all fingerprints search the tree together. From a node
    at distance d, a search follows only the edges d - radius to d + radius.
    """
    everyone = np.arange(len(prints))
    group = everyone.copy()
    left, right = [], []
    stack = [(everyone, everyone)]
    while stack:
        nodes, searching = stack.pop()
        root = nodes[0]
        far = np.bitwise_count(prints[nodes] ^ prints[root])
        away = np.bitwise_count(prints[searching] ^ prints[root]).astype(np.int16)
        near = searching[away <= radius]
        # One link for each group that is not yet joined to the root's.
        joined, first = np.unique(group[near], return_index=True)
        other = joined != group[root]
        if other.any():
            left.append(np.full(int(other.sum()), root))
            right.append(near[first[other]])
            group[np.isin(group, joined)] = group[root]
        for edge in np.unique(far[1:]):
            found = searching[np.abs(away - int(edge)) <= radius]
            if len(found):
                stack.append((nodes[1:][far[1:] == edge], found))
    none = np.empty(0, np.int64)
    return prints[np.concatenate([none, *left])], prints[np.concatenate([none, *right])]


def _block_keys(bits: Column, radius: int) -> Column:
    """Keys such that fingerprints within ``radius`` bits share at least one.

    64 bits are cut into radius + 2 blocks. Differences touch at most
    ``radius`` of them, so at least two blocks agree; each pair of blocks is a key.
    """
    cuts = [round(64 * i / (radius + 2)) for i in range(radius + 3)]
    blocks = [((1 << (high - low)) - 1) << low for low, high in zip(cuts, cuts[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*[F.struct(F.lit(i).alias("slot"), bits.bitwiseAND(F.lit(m)).alias("value")) for i, m in enumerate(signed)])


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Edges ``a, b`` that connect the distinct fingerprints lying within ``radius`` bits.

    Fingerprints that share a block key form a shard, and each shard is
    searched through its own tree. A shard above ``TREE_SIZE`` is cut into
    parts, and every two parts meet in one tree, so no link is lost and no task
    holds a whole large shard. The trees go to the tasks that search them by
    the shuffle: together they grow with the corpus and can't be broadcast.
    """
    keyed = prints.select("fingerprint", F.explode(_block_keys(F.col("fingerprint"), radius)).alias("key")).select("fingerprint", "key.*")
    shards = keyed.groupBy("slot", "value").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / TREE_SIZE).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    placed = (
        keyed.join(shards, ["slot", "value"])
        .withColumn("parts", parts)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("slot", "value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint")
    )
    tree = ["slot", "value", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = np.stack([batch[c].to_numpy().astype(np.int64) for c in [*tree, "fingerprint"]])
            table = table if rest is None else np.concatenate([rest, table], axis=1)
            starts = np.flatnonzero(np.concatenate([[True], (table[:4, 1:] != table[:4, :-1]).any(0)]))
            rest = table[:, starts[-1] :]
            yield links(table[4], starts)
        if rest is not None:
            yield links(rest[4], np.array([0, rest.shape[1]]))

    def links(bits: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        bits, sizes = bits.view(np.uint64), np.diff(starts)
        # In a tree of two, the second searches the first.
        twos = starts[:-1][sizes == 2]
        twos = twos[np.bitwise_count(bits[twos] ^ bits[twos + 1]) <= radius]
        found = [(bits[twos], bits[twos + 1])]
        found += [tree_links(bits[s : s + n], radius) for s, n in zip(starts[:-1], sizes) if n > 2]
        a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
        return pa.record_batch({"a": a, "b": b})

    return placed.repartition(*tree).sortWithinPartitions(*tree).mapInArrow(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id, digest, fingerprint, root, component_id`` for every row of ``docs``.

    Documents link when their fingerprints differ in at most ``radius`` bits.
    ``root`` names the component by a fingerprint, ``component_id`` by the
    smallest doc_id that links lead to. Equal fingerprints meet first, so
    copies cost one node however many there are. Null and empty texts share
    fingerprint 0. A component's id is null only if all its doc_ids are. An
    empty table gives an empty result.
    """
    printed = materialize(fingerprints(docs, shingle), "fingerprints")
    nodes = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(nodes, radius))
    rooted = nodes.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("bits"), "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = rooted.join(lowest, "root").select("bits", "root", "component_id")
    return printed.join(labels, F.col("fingerprint") == F.col("bits")).drop("bits")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """One document of each near-duplicate group, with all its columns: that with the smallest doc_id.

    Of rows that repeat this doc_id, one with the smallest text digest stays.
    A group without any doc_id keeps one row as well.
    """
    groups = near_duplicate_groups(docs, shingle, radius)
    kept = (
        groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy("root", "component_id")
        .agg(F.min("digest").alias("kept_digest"))
        .drop("root")
    )
    packed = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"), "doc_id", text_digest().alias("digest"))
    same = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("digest") == F.col("kept_digest"))
    return packed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "digest"]).select("doc.*")
