"""Language identification by rank-order profiles of n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustguard.llm.words import FOLDED, row_blocks

PROFILE = 400
UNKNOWN = "und"
_BLOCK_BYTES = 2 << 20

# Lower-case letters and non-ASCII bytes; all else separates words.
_LETTERS = FOLDED.copy()
_LETTERS[48:58] = 32


def ngram_counts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of all n-grams of one to three bytes that aren't all space.

    An n-gram's code holds its bytes, the first one highest. Words are set off
    by a space on either side, and no n-gram reaches over a space into another word.
    """
    letters = _LETTERS[np.frombuffer(b" " + text + b" ", np.uint8)]
    blank = letters == 32
    letters = letters[~blank | np.concatenate([[True], ~blank[:-1]])].astype(np.uint32)
    pairs = (letters[:-1] << np.uint32(8)) | letters[1:]
    triples = (pairs[:-1] << np.uint32(8)) | letters[2:]
    codes = [letters[letters != 32], pairs, triples[letters[1:-1] != 32]]
    every = np.sort(np.concatenate(codes))
    starts = np.flatnonzero(np.concatenate([[len(every) > 0], every[1:] != every[:-1]]))
    return every[starts], np.diff(np.concatenate([starts, [len(every)]]))


def most_frequent(codes: np.ndarray, counts: np.ndarray, most: int = PROFILE) -> np.ndarray:
    """The ``most`` most frequent codes in falling order; the smaller code leads a tie."""
    order = np.argsort((counts.astype(np.uint64) << np.uint64(32)) | (np.uint64(2**32 - 1) - codes.astype(np.uint64)))
    return codes[order[::-1][:most]]


def learn_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """Each language's most frequent n-grams over all given documents (``text``, ``lang``).

    Rows without text or language teach nothing. Every task sums its counts
    first; ``PROFILE`` codes for each language reach the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            langs = batch["lang"].to_pylist()
            texts = batch["text"].to_pylist()
            ends = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
            for first, end in row_blocks(ends, _BLOCK_BYTES):
                for lang in set(langs[first:end]):
                    text = " ".join(t for t, of in zip(texts[first:end], langs[first:end]) if of == lang)
                    parts = [ngram_counts(text.lower().encode()), *([total[lang]] if lang in total else [])]
                    codes, inverse = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
                    total[lang] = codes, np.bincount(inverse, np.concatenate([n for _, n in parts]), len(codes)).astype(np.int64)
        for lang, (codes, counts) in total.items():
            yield pa.record_batch({"lang": [lang] * len(codes), "code": codes.astype(np.int64), "n": counts})

    counted = docs.where("text is not null and lang is not null").select("text", "lang").mapInArrow(run, "lang string, code long, n long")
    place = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    ranked = counted.groupBy("lang", "code").agg(F.sum("n").alias("n")).withColumn("place", F.row_number().over(place))
    rows = ranked.where(F.col("place") <= PROFILE).orderBy("lang", "place").collect()
    return {lang: np.array([r.code for r in rows if r.lang == lang], np.uint32) for lang in sorted({r.lang for r in rows})}


class Profiles:
    """Languages' n-gram ranks, searched by code."""

    def __init__(self, profiles: dict[str, np.ndarray]):
        self.names = list(profiles)
        self.sorted = [(np.sort(codes), np.argsort(codes, kind="stable")) for codes in profiles.values()]

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The language whose profile is least out of place, and 1 minus its mean distance.

        Each of the text's most frequent n-grams adds the difference between its
        ranks in the text and in the language, or ``PROFILE`` where the language
        lacks it. The first language by name wins a tie.
        """
        if not text or not self.names or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        codes = most_frequent(*ngram_counts(text.lower().encode()))
        ranks, distances = np.arange(len(codes)), []
        for known, places in self.sorted:
            at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
            distances.append(np.where(known[at] == codes, np.abs(places[at] - ranks), PROFILE).mean() / PROFILE)
        best = int(np.argmin(distances))
        return self.names[best], float(1 - distances[best])


def predict_language(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id, lang_pred, score`` for every document, from its text alone.

    A text that is null, empty or without any letter gets ``und`` and score 0.
    """
    known = Profiles(profiles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [known.nearest(text.as_py()) for text in batch["text"]]
            names, scores = zip(*found) if found else ((), ())
            yield pa.record_batch({"doc_id": batch["doc_id"], "lang_pred": pa.array(names, pa.string()), "score": pa.array(scores, pa.float64())})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
