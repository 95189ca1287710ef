"""Packs documents' tokens into training sequences of one size, leaving as little room as possible.

Documents are planned by length alone. There are at most as many lengths as a
sequence has tokens, so the plan stays small however many documents there are,
and a join by length and number gives every document its place.
"""

from __future__ import annotations

import zlib
from array import array
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gustguard.llm.words import row_blocks, text_bytes
from gustguard.session import materialize

# Lengths above a sequence's eighth are planned together, the others fill what is left.
LARGE_PART = 8
GROUPS = 40
# Each length's documents are numbered in this many hash buckets.
NUMBERING_BUCKETS = 256
_BLOCK_BYTES = 1 << 22
_PIVOTS = 4000
# A worker starts over when it knows this many words; only time depends on it.
KNOWN_WORDS = 1 << 19
_ENCODED_AT_ONCE = 1 << 12

# What some equal sequences hold, as lengths and how often each occurs, and how many sequences there are.
Pattern = tuple[list[tuple[int, int]], int]


# ---- tokens --------------------------------------------------------------------------

# ASCII letters, digits and marks, as 1, 2 and 3. An apostrophe may belong to the letters
# after it and a bar to a special token, so neither is parted from its neighbours.
_KINDS = np.zeros(256, np.uint8)
_KINDS[33:127] = 3
_KINDS[48:58] = 2
_KINDS[65:91] = _KINDS[97:123] = 1
_KINDS[[39, 124]] = 0


def part_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with spaces between letters, digits and marks, and their new offsets.

    The tokenizer parts them there anyway, so the ids stay the same, but there are fewer distinct words.
    """
    kinds = _KINDS[data]
    left, right = kinds[:-1], kinds[1:]
    cuts = np.flatnonzero((left > 0) & (right > 0) & ((left != right) | (left == 2))) + 1
    return np.insert(data, cuts, 32), offsets + np.searchsorted(cuts, offsets)


class WordIds:
    """A tokenizer's ids of the words met so far, so that a word is encoded once and not at each place."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def _add(self, words: list[bytes], found: Iterable[list[int]]) -> None:
        for word, ids in zip(words, found):
            self.known[word] = len(self.known)
            self.ids.extend(ids)
            self.ends.append(len(self.ids))

    def look_up(self, words: list[bytes]) -> np.ndarray:
        """Numbers of the words, encoding those that are new."""
        words = [w if b"|" in w else w.lower() for w in words]
        if len(self.known) + len(words) > KNOWN_WORDS:
            self._forget()
        new = list({w: None for w in words if w not in self.known})
        # The tokenizer's other steps leave small ASCII letters as they are.
        plain = [w for w in new if w.isalpha()]
        tokenize = self.tokenizer.model.tokenize
        self._add(plain, ([token.id for token in tokenize(w.decode())] for w in plain))
        other = [w for w in new if not w.isalpha()]
        for first in range(0, len(other), _ENCODED_AT_ONCE):
            part = other[first : first + _ENCODED_AT_ONCE]
            self._add(part, (e.ids for e in self.tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)))
        return np.array([self.known[w] for w in words], np.int64)


@lru_cache(1)
def _word_ids(tokenizer: str) -> WordIds:
    return WordIds(Tokenizer.from_str(tokenizer))


def token_ids(texts: list[bytes], known: WordIds, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts' ids, each text's followed by ``end_id``, and where each text starts and the last ends."""
    words = [text.split() for text in texts]
    listed = pa.array([w for of_text in words for w in of_text], pa.binary()).dictionary_encode()
    number = known.look_up(listed.dictionary.to_pylist())
    ends = np.cumsum([len(of_text) for of_text in words])
    # Minus one stands for the end of a text, whose id follows all words' ids.
    codes = np.insert(number[listed.indices.to_numpy()], ends, -1)
    ids = np.append(np.array(known.ids, np.uint32), np.uint32(end_id))
    starts = np.array(known.ends)
    counts = np.append(np.diff(starts), 1)[codes]
    upto = np.concatenate([[0], np.cumsum(counts)])
    place = np.repeat(starts[codes] - upto[:-1], counts) + np.arange(upto[-1])
    return ids[place], upto[np.concatenate([[0], ends + np.arange(1, len(texts) + 1)])]


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` (and ``ids``) for each piece of each document.

    A document is its text's ids and ``end_id``. Only one longer than
    ``capacity`` is cut, and only its last piece may be shorter. Null and empty
    texts are ``end_id`` alone. ``ids_crc32`` covers little-endian 32-bit ids. The
    tokenizer has to fold case, to drop white space and to part letters, digits and
    marks, so that words can be encoded alone. Its file is read here and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            for first, end in row_blocks(offsets, _BLOCK_BYTES):
                parted, at = part_words(data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first])
                texts = [parted[a:b].tobytes() for a, b in zip(at, at[1:])]
                ids, bounds = token_ids(texts, _word_ids(tokenizer), end_id)
                pieces = -(-np.diff(bounds) // capacity)
                row = np.repeat(np.arange(end - first), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(np.diff(bounds)[row] - start, capacity)
                parts = [ids[a : a + n].astype("<u4") for a, n in zip(bounds[row] + start, length)]
                columns = {
                    "doc_id": batch["doc_id"].take(pa.array(first + row)),
                    "piece": piece.astype(np.int32),
                    "start": start,
                    "length": length,
                    "ids_crc32": pa.array([zlib.crc32(p.tobytes()) for p in parts], pa.int64()),
                }
                yield pa.record_batch(columns | ({"ids": pa.array(parts, pa.list_(pa.int64()))} if keep_ids else {}))

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + (", ids array<long>" if keep_ids else "")
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, schema)


# ---- plan ----------------------------------------------------------------------------

def group_lengths(counts: dict[int, int], groups: int) -> list[list[tuple[int, int]]]:
    """Lengths and their counts, longest first, in groups of as equal document numbers as whole lengths allow."""
    total, seen, found = sum(counts.values()), 0, {}
    for length in sorted(counts, reverse=True):
        found.setdefault(seen * groups // total, []).append((length, counts[length]))
        seen += counts[length]
    return list(found.values())


def best_configuration(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> np.ndarray:
    """How often to take each size so that all fit into ``capacity`` and are worth most."""
    best = np.zeros(capacity + 1)
    choices = []
    while True:
        # One more item in every room, whichever is worth most beside the best of the rest.
        richer, choice = best.copy(), np.full(capacity + 1, -1)
        for i in np.flatnonzero(worth > 0):
            value = best[: capacity + 1 - sizes[i]] + worth[i]
            better = value > richer[sizes[i] :] + 1e-12
            richer[sizes[i] :][better], choice[sizes[i] :][better] = value[better], i
        if (choice < 0).all():
            break
        best = richer
        choices.append(choice)
    taken, room = np.zeros(len(sizes), np.int64), capacity
    for choice in reversed(choices):
        if choice[room] >= 0:
            taken[choice[room]] += 1
            room -= sizes[choice[room]]
    return taken


def optimise_configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Configurations (columns) and how often to use each, so that all items fit into the fewest sequences.

    A linear programme whose columns are found as they are needed: the current
    solution prices the sizes, and the configuration worth most enters while it
    is worth more than one sequence.
    """
    columns = np.diag(capacity // sizes).astype(float)
    uses = demand / columns.diagonal()
    for _ in range(_PIVOTS):
        prices = np.linalg.solve(columns.T, np.ones(len(sizes)))
        entering = best_configuration(sizes, prices, capacity)
        if prices @ entering <= 1 + 1e-7:
            break
        change = np.linalg.solve(columns, entering.astype(float))
        ratios = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        leaving = int(np.argmin(ratios))
        step = max(ratios[leaving], 0)
        uses = np.maximum(uses - step * change, 0)
        columns[:, leaving], uses[leaving] = entering, step
    return columns.astype(np.int64), uses


class Stock:
    """How many documents of each length are still to be placed."""

    def __init__(self, counts: dict[int, int]):
        self.counts = dict(counts)
        self.lengths = sorted(counts)

    def longest(self, room: int) -> int | None:
        """The greatest length left that fits."""
        at = bisect_right(self.lengths, room)
        return self.lengths[at - 1] if at else None

    def take(self, length: int, number: int) -> None:
        self.counts[length] -= number
        if not self.counts[length]:
            del self.counts[length]
            self.lengths.pop(bisect_right(self.lengths, length) - 1)


def substitute(
    sizes: np.ndarray, configurations: np.ndarray, uses: np.ndarray, capacity: int, spare: int, counts: dict[int, int]
) -> tuple[list[Pattern], dict[int, int]]:
    """Fill the configurations' places with actual documents; returns the patterns and the documents left.

    A place takes the longest document up to its rounded size. The last one takes
    the longest that fits into what the others leave of the sequence, so the room
    lost by rounding is used, and later places find a shorter document instead.
    Sequences with more than ``spare`` tokens of room are undone.
    """
    stock, patterns, undone = Stock(counts), [], Counter()
    for column, often in zip(configurations.T, np.floor(uses + 1e-6).astype(np.int64).tolist()):
        places = np.repeat(sizes, column).tolist()
        while often and stock.lengths:
            room, chosen = capacity, Counter()
            for place, size in enumerate(places, 1):
                length = stock.longest(room if place == len(places) else min(size, room))
                if length is not None:
                    stock.take(length, 1)
                    chosen[length] += 1
                    room -= length
            if not chosen:
                break
            more = min(often - 1, *(stock.counts.get(length, 0) // n for length, n in chosen.items()))
            for length, n in chosen.items() if more else ():
                stock.take(length, n * more)
            if room <= spare:
                patterns.append((list(chosen.items()), more + 1))
            else:
                undone.update({length: n * (more + 1) for length, n in chosen.items()})
            often -= more + 1
    return patterns, undone + Counter(stock.counts)


def fit_best(patterns: list[Pattern], counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Put each remaining document, longest first, into the fullest sequence that still has room, or a new one."""
    open_ones: dict[int, list[Pattern]] = {}
    for content, often in patterns:
        open_ones.setdefault(capacity - sum(n * times for n, times in content), []).append((content, often))
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r in open_ones if r >= length), default=None)
            if room is None:
                content, often = [], left
                room = capacity
            else:
                content, often = open_ones[room].pop()
                if not open_ones[room]:
                    del open_ones[room]
            # The fullest sequence stays the fullest until the length no longer fits.
            each = min(room // length, left)
            used = min(often, left // each)
            if often > used and room < capacity:
                open_ones.setdefault(room, []).append((content, often - used))
            open_ones.setdefault(room - each * length, []).append((content + [(length, each)], used))
            left -= each * used
    return [pattern for same in open_ones.values() for pattern in same]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """What to put into each sequence, from how many pieces there are of each length.

    Large lengths are rounded up to the longest of their group, the best
    configurations of these few sizes are found, and actual documents take the
    places. The rest, small lengths included, is fitted last. Keeping only full
    sequences leaves more to choose from then, while keeping all of them is better
    where few lengths go together, so both are planned and the shorter plan counts.
    """
    large = {length: n for length, n in counts.items() if length > capacity // LARGE_PART}
    small = Counter({length: n for length, n in counts.items() if length not in large})
    if not large:
        return fit_best([], small, capacity)
    groups = group_lengths(large, GROUPS)
    sizes = np.array([group[0][0] for group in groups])
    demand = np.array([sum(n for _, n in group) for group in groups], float)
    best = optimise_configurations(sizes, demand, capacity)
    plans = []
    for spare in (0, capacity):
        patterns, left = substitute(sizes, *best, capacity, spare, large)
        plans.append(fit_best(patterns, left + small, capacity))
    return min(plans, key=lambda plan: sum(often for _, often in plan))


# ---- places --------------------------------------------------------------------------

def number_within_length(pieces: DataFrame) -> DataFrame:
    """``pieces`` with a gapless ``number`` among those of equal length, from 0.

    A length that many documents share is numbered in several buckets. Order
    follows the pieces' own values, so a repeated task gives the same numbers.
    """
    bucket = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(NUMBERING_BUCKETS)).cast("int")
    dealt = pieces.withColumn("bucket", bucket)
    before = Window.partitionBy("length").orderBy("bucket")
    sizes = dealt.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    firsts = sizes.select("length", "bucket", (F.sum("n").over(before) - F.col("n")).alias("first"))
    place = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32"))
    placed = dealt.withColumn("place", place).join(firsts, ["length", "bucket"])
    return placed.withColumn("number", F.col("first") + F.col("place") - 1).drop("bucket", "first", "place")


def place_pieces(pieces: DataFrame, plan: list[Pattern]) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` by the plan, which holds at most some thousand patterns."""
    slots, used, sequence = [], Counter(), 0
    for content, often in plan:
        offset = 0
        for length, times in content:
            slots.append((length, used[length], times, sequence, offset))
            used[length] += times * often
            offset += length * times
        sequence += often
    length, first, times, start, offset = np.array(sorted(slots) or np.empty((0, 5)), np.int64).T

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        lengths, numbers = lengths.to_numpy(np.int64), numbers.to_numpy(np.int64)
        # The last slot that starts at or before the number, among those of the same length.
        key = lambda size, number: (size << 48) + number
        slot = np.searchsorted(key(length, first), key(lengths, numbers), "right") - 1
        turn = numbers - first[slot]
        return pd.DataFrame({"sequence_id": start[slot] + turn // times[slot], "offset": offset[slot] + turn % times[slot] * lengths})

    return number_within_length(pieces).withColumn("place", place("length", "number")).select(*pieces.columns, "place.*")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """All pieces of ``cut_documents``, each with its ``sequence_id`` and its ``offset`` there.

    Pieces in a sequence follow each other without gaps, ``capacity`` tokens at
    most. Repeated rows are packed as often as they occur, and a null doc_id is
    kept. Only the number of pieces of each length reaches the driver. An empty
    table gives an empty result.
    """
    pieces = materialize(cut_documents(docs, tokenizer_file, capacity, end_id, keep_ids), "token-pieces")
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    return place_pieces(pieces, plan_sequences(counts, capacity))


def join_sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids, doc_ids``: the training sequences of documents packed with their ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.doc_id").alias("doc_ids")
    )
