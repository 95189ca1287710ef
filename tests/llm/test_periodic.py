"""Periodic runs against a search of every period; all texts are made up for the tests."""

import hashlib
from collections import Counter
from fractions import Fraction

import numpy as np

from gustguard.llm import jobs, periodic


def every_run(words):
    """Longest stretches that keep a period, with the smallest one, by start and then period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - at + period >= max(6, 4 * period):
                found.setdefault((at - period, end - at + period), period)
            at = max(end, at + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def digests(words):
    runs = every_run(words)
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None,) * 3)
    return (
        len(runs), *best, None if best[0] is None else 1000 * best[1] // best[2],
        hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest(),
        hashlib.sha256(" ".join(w for i, w in enumerate(words) if i not in gone).encode()).hexdigest(),
    )


def test_runs_match_a_search_of_every_period(spark):
    rng = np.random.default_rng(2)
    texts = [None, "", " \n ", "a a a a a", "a a a a a a", "b a a a a a a", "x y x y x y x y", "\xa0 \xa0 \xa0 \xa0 \xa0 \xa0", "la " * 5000]
    for _ in range(400):
        parts = [np.resize(rng.integers(0, rng.integers(1, 4), rng.integers(1, 9)), rng.integers(1, 50)) for _ in range(rng.integers(1, 6))]
        texts.append("\t".join("äbc"[i] for part in parts for i in part))
    texts.append(" ".join(f"w{i % 700}" for i in range(40_000)))
    rows = [(i, text, 1, "clash") for i, text in enumerate(texts)] + [(4, texts[4], 1, "clash"), (None, texts[5], 1, "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, collapsed string")
    split = lambda text: [w.decode() for w in (text or "").encode().split()]
    slow = {texts[8]: digests(["la"] * 5000), texts[-1]: None}
    got = Counter(tuple(r) for r in jobs.periodic_runs(docs).where(f"doc_id is null or doc_id <> {len(texts) - 1}").collect())
    assert got == Counter((i, *(slow.get(text) or digests(split(text)))) for i, text, *_ in rows if text != texts[-1])
    (last,) = jobs.periodic_runs(docs).where(f"doc_id = {len(texts) - 1}").collect()
    assert tuple(last)[1:6] == (1, 0, 40_000, 700, 57_142)


def test_no_documents_have_no_runs(spark):
    assert periodic.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
