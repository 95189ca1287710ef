"""Packed sequences against the documents' own tokens; all texts are made up for the tests."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from gustguard.llm import jobs, packing

SCHEMA = "doc_id long, text string, piece string, length int"
FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
RNG = random.Random(4)
WORDS = ["".join(RNG.choices("aeilnorst'", k=RNG.randint(1, 9))) for _ in range(300)] + ["Ünder", "12.5%", "日本", "é́", "́x", "ΟΔΟΣ", "a\x85b", "a\xa0b", "\x1c", "😀!!"]


@pytest.fixture(scope="module")
def texts():
    rows = [" ".join(RNG.choices(WORDS, k=RNG.randint(1, 400))) for _ in range(150)]
    rows += [None, "", " \n\t ", "same text"] + ["same text"] * 40 + [" ".join(RNG.choices(WORDS, k=30_000)), "x" * 50_000]
    return [(i, text, "clash", i) for i, text in enumerate(rows)] + [(3, rows[3], None, None), (None, rows[4], None, None)]


def test_packed_sequences_hold_every_document_once(spark, texts):
    tokenizer = Tokenizer.from_file(FILE)
    want = Counter((i, tuple(tokenizer.encode(text or "", add_special_tokens=False).ids + [0])) for i, text, *_ in texts)
    packed = packing.pack_documents(spark.createDataFrame(texts, SCHEMA), FILE, 512, keep_ids=True).cache()
    rows = packed.collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids)
        assert r.start == 512 * r.piece
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    got = Counter()
    for doc_id, parts in pieces.items():
        copies = sum(r.piece == 0 for r in parts)
        parts.sort(key=lambda r: r.piece)
        whole = [part for r in parts[::copies] for part in r.ids]
        got[doc_id, tuple(whole)] += copies
    assert got == want
    for parts in sequences.values():
        parts.sort(key=lambda r: r.offset)
        ends = np.cumsum([r.length for r in parts])
        assert [r.offset for r in parts] == [0, *ends[:-1]] and ends[-1] <= 512
    assert len(sequences) <= 1.01 * sum(r.length for r in rows) / 512 + 1
    joined = {r.sequence_id: r.ids for r in packing.join_sequences(packed).collect()}
    assert joined == {s: [i for r in parts for i in r.ids] for s, parts in sequences.items()}


def test_plans_use_every_length_and_beat_plain_best_fit_where_few_go_together():
    rng = np.random.default_rng(0)
    for low, high, repeat in ((1, 2049, 1), (500, 1100, 100), (1, 40, 9), (2048, 2049, 7), (650, 700, 3)):
        counts = {int(k): int(v) * repeat for k, v in Counter(rng.integers(low, high, 900).tolist()).items()}
        plan = packing.plan_sequences(counts, 2048)
        used = Counter()
        for content, often in plan:
            assert sum(length * times for length, times in content) <= 2048 and often > 0
            used.update({length: 0 for length, _ in content})
            for length, times in content:
                used[length] += times * often
        assert used == counts
        total = lambda some: sum(often for _, often in some)
        assert total(plan) <= total(packing.fit_best([], counts, 2048)) + 1
        if low == 500:
            assert total(plan) < 0.98 * total(packing.fit_best([], counts, 2048))
    assert packing.plan_sequences({}, 2048) == []


def test_no_documents_make_no_sequences(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.packed_documents(spark, str(tmp_path)).collect() == []
