"""A phrase with ever new surroundings must not bring all of them to one task."""

import random
from collections import Counter

import numpy as np

from gustguard.llm import substrings

LIMIT = 20_000


def _texts(count: int) -> list[bytes]:
    # Random words around one phrase of 30 bytes, and a passage that a third of the texts share.
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7))
    passage = " ".join(word() for _ in range(12))
    texts = []
    for i in range(count):
        parts = [" ".join([*(word() for _ in range(6)), "under the terms of the license", *(word() for _ in range(6))])]
        texts.append(" ".join([*parts, passage] if i % 3 == 0 else parts).encode())
    return texts


def _loads(texts: list[bytes], crowds: list[np.ndarray]) -> Counter:
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    runs = {}
    for start, count, seed in zip(*(x.tolist() for x in substrings.window_runs(data, offsets, crowds))):
        runs[data[start : start + count + substrings.WINDOW - 1].tobytes()] = seed
    loads = Counter()
    for run, seed in runs.items():
        loads[seed] += len(run)
    return loads


def test_no_seed_gathers_more_as_texts_grow(spark):
    for count in (1000, 4000):
        texts = _texts(count)
        assert max(_loads(texts, []).values()) > 30 * count > LIMIT
        table = spark.createDataFrame([(t.decode(),) for t in texts], "text string").selectExpr("encode(text, 'UTF-8') text").coalesce(1)
        assert max(_loads(texts, substrings.crowded_seeds(table, LIMIT, one_in=1)).values()) <= LIMIT


def test_equal_windows_share_their_seed_at_every_length():
    texts = _texts(300)
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    crowds = []
    for _ in substrings.SEEDS:
        starts, counts, seeds = substrings.window_runs(data, offsets, crowds)
        seed_of, places = {}, set()
        for start, count, seed in zip(starts.tolist(), counts.tolist(), seeds.tolist()):
            for at in range(start, start + count):
                assert at not in places
                places.add(at)
                assert seed_of.setdefault(data[at : at + substrings.WINDOW].tobytes(), seed) == seed
        assert len(places) == sum(len(t) - substrings.WINDOW + 1 for t in texts)
        # Half of all seeds are crowded here, so that every length has both kinds.
        crowds.append(np.unique(seeds)[::2])
        crowds = crowds[: len(substrings.SEEDS) - 1]


def test_split_crowds_remove_the_same_bytes(spark):
    texts = _texts(600)
    docs = spark.createDataFrame([(i, t.decode()) for i, t in enumerate(texts)] + [(600, None), (601, "")], "doc_id long, text string")
    rows = lambda limit: sorted((r.doc_id, r.n_bytes, r.kept_sha256) for r in substrings.cut_repeats(docs, limit).collect())
    whole, split = rows(1 << 30), rows(500)
    assert whole == split
    assert len(split) == 602
    assert sum(n for _, n, _ in split) == sum(map(len, texts))
