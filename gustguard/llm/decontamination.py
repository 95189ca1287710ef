"""Find benchmark items inside documents by the SimHash of short windows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustguard.llm.words import fold, row_blocks, text_bytes, word_hashes, word_starts

RADIUS = 3
SHINGLE = 5
SIMILARITY = 0.8
# Half a window has this many words at most. Changes that leave a long item
# similar enough leave more than three halves in a row untouched, so that one
# whole window stays equal wherever the changes are.
MAX_STEP = 8
# Benchmark text that one index may hold; a larger benchmark is searched in several passes.
INDEX_BYTES = 16 << 20
_BLOCK_BYTES = 4 << 20


def _vote_sums(hashes: np.ndarray, step: int) -> np.ndarray:
    """Votes for each of 64 bits by every full run of ``step`` words."""
    runs = len(hashes) // step
    bits = np.unpackbits(hashes[: runs * step].view(np.uint8).reshape(runs * step, 8), axis=1)
    return bits.reshape(runs, step, 64).sum(1, dtype=np.int16 if step < 2**14 else np.int32)


def _wide_sums(hashes: np.ndarray, step: int, runs: int, known: dict[tuple[int, int], np.ndarray]) -> np.ndarray:
    """Votes by every ``runs`` neighbouring runs of ``step`` words, put together from those of fewer runs."""
    if (step, runs) not in known:
        if runs == 1:
            sums = _vote_sums(hashes, step)
        else:
            low = runs // 2 if runs % 2 == 0 else runs - 1
            left, right = (_wide_sums(hashes, step, part, known) for part in (low, runs - low))
            count = max(0, len(hashes) // step - runs + 1)
            kind = np.int16 if runs * step < 2**15 else np.int32
            sums = np.add(left[:count], right[low : low + count], dtype=kind)
        known[step, runs] = sums
    return known[step, runs]


def _prints(votes: np.ndarray, words: int) -> np.ndarray:
    return np.packbits(2 * votes > words, axis=1).view(np.uint64).ravel()


def _item_sized(words: int, step: int) -> int:
    """Half windows in the widest window that an item of ``words`` words surely holds wherever it stands.

    Rounded down to 2, 3, 4, 6, 8, 12 ..., so that items of all lengths share few widths.
    """
    most = max(2, (words + 1) // step - 1)
    power = 1 << (most.bit_length() - 1)
    return power + power // 2 if most >= power + power // 2 else power


def weighted_similarity(a: list, b: list, shingle: int) -> float:
    """Jaccard similarity of two word sequences' shingles, each weighted by its count."""
    def grams(words: list) -> Counter:
        return Counter(tuple(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1)))

    x, y = grams(a), grams(b)
    return (x & y).total() / (x | y).total()


class ItemIndex:
    """SimHash windows of benchmark items behind Hamming blocks.

    An item of n words belongs to the size class of half windows h, the power
    of two with 4h <= n + 1 < 8h (1 to ``MAX_STEP`` words). Any stretch that holds
    the item holds a full window of 2h words that starts at a multiple of h,
    so documents need windows at these starts only, while items have one at
    every word. A second kind of window, nearly as long as the item, starts at the
    same places: it bears changes all over the item that leave no short window
    whole, as long as they are few for its length. 64 bits are cut into radius + 1 blocks: fingerprints within
    the radius agree in one of them at least, and each block has a table from
    its value to the item windows that show it.
    """

    def __init__(self, item_ids: list, texts: pa.Array, radius: int = RADIUS):
        data, offsets = text_bytes(texts)
        folded, offsets = fold(data, offsets)
        self.radius, self.items, windows = radius, [], {}
        for item_id, start, end in zip(item_ids, offsets[:-1], offsets[1:]):
            part = folded[start:end]
            hashes = word_hashes(part, word_starts(part))
            if not len(hashes):
                continue
            step = max(1, 1 << ((len(hashes) + 1) // 4).bit_length() - 1) if len(hashes) > 2 else 1
            step = min(step, MAX_STEP)
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
            for halves in {2, _item_sized(len(hashes), step)}:
                width = min(halves * step, len(hashes))
                sums = np.lib.stride_tricks.sliding_window_view(bits, width, 0).sum(2, dtype=np.int32)
                prints = _prints(sums, width)
                windows.setdefault((step, width), []).append((prints, np.full(len(prints), len(self.items)), np.arange(len(prints))))
            self.items.append((item_id, hashes))
        self.classes = {}
        for size, parts in windows.items():
            prints, items, places = (np.concatenate(x) for x in zip(*parts))
            tables = []
            for low, high in self._blocks():
                values = self._value(prints, low, high)
                order = np.argsort(values, kind="stable")
                tables.append((order, np.searchsorted(values[order], np.arange((1 << (high - low)) + 1))))
            self.classes[size] = (prints, items, places, tables)

    def _blocks(self) -> list[tuple[int, int]]:
        cuts = [round(64 * i / (self.radius + 1)) for i in range(self.radius + 2)]
        return list(zip(cuts, cuts[1:]))

    @staticmethod
    def _value(prints: np.ndarray, low: int, high: int) -> np.ndarray:
        return ((prints >> np.uint64(low)) & np.uint64((1 << (high - low)) - 1)).astype(np.int64)

    def candidates(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Word positions at which an item would start, and the items' numbers."""
        votes: dict[tuple[int, int], np.ndarray] = {}
        for (step, width), (prints, items, places, tables) in self.classes.items():
            own = _prints(_wide_sums(hashes, step, width // step, votes), width)
            for (low, high), (order, firsts) in zip(self._blocks(), tables):
                value = self._value(own, low, high)
                counts = firsts[value + 1] - firsts[value]
                hit = np.flatnonzero(counts)
                counts = counts[hit]
                within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                window = np.repeat(hit, counts)
                entry = order[np.repeat(firsts[value[hit]], counts) + within]
                near = np.bitwise_count(own[window] ^ prints[entry]) <= self.radius
                yield window[near] * step - places[entry[near]], items[entry[near]]

    def matches(self, hashes: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
        """``row, item, first word, words, similarity`` of each verified place.

        ``rows`` has the first word of each row and the end of the last.
        """
        found = [np.stack(x) for x in self.candidates(hashes)]
        starts, items = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.empty((2, 0), np.int64)
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        for start, item in zip(starts.tolist(), items.tolist()):
            words = self.items[item][1]
            middle = min(max(start + len(words) // 2, 0), len(hashes) - 1)
            row = int(np.searchsorted(rows, middle, "right")) - 1
            low, high = max(start, int(rows[row])), min(start + len(words), int(rows[row + 1]))
            if best.get((row, item), (0,))[0] < 1:
                alike = weighted_similarity(hashes[low:high].tolist(), words.tolist(), SHINGLE)
                if alike >= SIMILARITY and alike > best.get((row, item), (0,))[0]:
                    best[row, item] = (alike, low - int(rows[row]), high - low)
        for (row, item), (alike, low, count) in best.items():
            yield row, item, low, count, alike


def _index_parts(benchmark: DataFrame) -> Iterator[tuple[list, pa.Array]]:
    """The benchmark in parts of about ``INDEX_BYTES``, so that no index outgrows a task."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // INDEX_BYTES)
    for part in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        table = rows.select("item_id", F.col("text").cast("binary").alias("text")).toArrow()
        yield table["item_id"].to_pylist(), table["text"].combine_chunks()


def _join_parts(found: list[DataFrame]) -> DataFrame:
    """One row for each document from the results of several benchmark parts.

    Repeated documents have equal matches in a part, so that their number there
    says how many rows to give back.
    """
    parts = reduce(DataFrame.union, [part.withColumn("part", F.lit(i)) for i, part in enumerate(found)])
    once = parts.groupBy("doc_id", "digest", "part").agg(F.count("*").alias("rows"), F.first("matches").alias("matches"))
    joined = once.groupBy("doc_id", "digest").agg(
        F.max("rows").alias("rows"), F.sort_array(F.flatten(F.collect_list("matches"))).alias("matches")
    )
    return joined.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "rows"))).select("doc_id", "digest", "matches")


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, digest, matches`` for each document that holds a benchmark item.

    ``matches`` lists ``item_id, first_word, n_words, similarity``, the best
    place of each item. An item is found where a window of the document has a
    fingerprint within ``RADIUS`` bits of one of the item's and the stretch of
    the item's length around it reaches a weighted similarity of ``SIMILARITY``
    on ``SHINGLE``-word shingles. Words are runs of letters and digits, A-Z
    lower-cased; others are separators. Null and empty texts hold nothing, an
    item without words is nowhere, and repeated items are reported each.
    """
    schema = "doc_id long, digest long, matches array<struct<item_id long, first_word long, n_words long, similarity double>>"
    read = docs.select(
        "doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("digest"), F.col("text").cast("binary").alias("text")
    )
    found = []
    for item_ids, texts in _index_parts(benchmark):
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(item_ids, texts))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                data, offsets = text_bytes(batch["text"])
                rows, lists = [], []
                for first, end in row_blocks(offsets, _BLOCK_BYTES):
                    folded, at = fold(data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first])
                    starts = word_starts(folded)
                    by_row: dict[int, list] = {}
                    for row, item, low, count, alike in index.value.matches(word_hashes(folded, starts), np.searchsorted(starts, at)):
                        by_row.setdefault(first + row, []).append((index.value.items[item][0], low, count, alike))
                    rows += by_row
                    lists += by_row.values()
                names = ("item_id", "first_word", "n_words", "similarity")
                kept = batch.take(pa.array(rows, pa.int64()))
                matches = pa.array([[dict(zip(names, m)) for m in sorted(x)] for x in lists], pa.list_(pa.struct(
                    [("item_id", pa.int64()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("similarity", pa.float64())]
                )))
                yield pa.record_batch({"doc_id": kept["doc_id"], "digest": kept["digest"], "matches": matches})

        found.append(read.mapInArrow(run, schema))
    if len(found) < 2:
        return found[0] if found else docs.sparkSession.createDataFrame([], schema)
    return _join_parts(found)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all columns, that hold no benchmark item of at least ``SHINGLE`` words.

    Shorter items, single words even, stand in many texts that owe the benchmark
    nothing; ``find_benchmark_items`` still reports them.
    """
    leaked = find_benchmark_items(docs, benchmark).where(F.exists("matches", lambda m: m["n_words"] >= SHINGLE))
    found = leaked.select(F.col("doc_id").alias("found_id"), F.col("digest").alias("found_digest"))
    # In a struct, so that no column of the documents can have the same name as one of these.
    packed = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"), "doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("digest")
    )
    same = F.col("digest").eqNullSafe(F.col("found_digest")) & F.col("doc_id").eqNullSafe(F.col("found_id"))
    return packed.join(found, same, "left_anti").select("doc.*")
