"""License scan: exact phrases, and short notices that may hold a few errors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustguard.llm.words import fold, row_blocks, text_bytes, word_starts

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Common notices as lower-case words, and their labels.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache",
    "licensed under the gnu general public license version 3": "gpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "subject to the terms of the mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "free and unencumbered software released into the public domain": "unlicense",
    "licensed under cc by 4 0": "cc-by",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nc 4 0": "cc-by-nc",
}
# One error (a byte added, left out or changed) is allowed for so many bytes.
BYTES_PER_ERROR = 16
_BLOCK_BYTES = 4 << 20

SCHEMA = """doc_id long, n_words long,
    phrases array<struct<label string, first_word long, n_words long>>,
    notices array<struct<label string, first_word long, n_words long, errors int, similarity double>>"""


def _places(text: bytes, part: bytes) -> Iterator[int]:
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


class Notice:
    """A notice cut into one more seed than it may hold errors: one seed at least is then exact."""

    def __init__(self, words: str, label: str, errors: int | None = None):
        self.text, self.label = words.encode() + b" ", label
        self.errors = len(words) // BYTES_PER_ERROR if errors is None else errors
        cuts = [round(len(words) * i / (self.errors + 1)) for i in range(self.errors + 2)]
        self.seeds = [(low, self.text[low:high]) for low, high in zip(cuts, cuts[1:])]
        # A first word of up to three letters has to be exact: with one changed it is another word.
        head = regex.match(rb"(?:[a-z]{1,3} )?", self.text)[0]
        tail = regex.escape(self.text[len(head) :])
        self.pattern = regex.compile(rb"(?b)(?<![^ ])%b(?:%b){e<=%d}(?<= )" % (head, tail, self.errors))

    def find(self, text: bytes, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Start, end and errors of each place in the rows that ``offsets`` bound."""
        starts = sorted({at - low for low, seed in self.seeds for at in _places(text, seed)})
        done = -1
        for start in starts:
            seed_at = min(max(start + len(self.text) // 2, 0), len(text) - 1)
            row = int(np.searchsorted(offsets, seed_at, "right")) - 1
            low = max(start - self.errors, int(offsets[row]), done)
            high = min(start + len(self.text) + self.errors, int(offsets[row + 1]))
            if high > low and (found := self.pattern.search(text, low, high)):
                done = found.end()
                yield found.start(), found.end(), sum(found.fuzzy_counts)


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """``doc_id, n_words, phrases, notices`` for every document; words count from 0.

    Words are runs of digits, ASCII letters (A-Z lower-cased) and non-ASCII
    characters. ``phrases`` lists every place where a phrase's words stand one
    after the other, ``notices`` the places that match a notice with at most
    one error for ``BYTES_PER_ERROR`` bytes, and outside these the places that
    match a phrase with one error. Neither crosses documents. Null
    and empty texts have no words; repeated rows are each reported.
    """
    exact = [(words.encode() + b" ", label) for words, label in phrases.items()]
    fuzzy = [Notice(words, label) for words, label in notices.items()]
    close = [Notice(words, label, 1) for words, label in phrases.items()]
    kinds = [pa.field(n, pa.int64()) for n in ("first_word", "n_words")]
    phrase = pa.list_(pa.struct([pa.field("label", pa.string()), *kinds]))
    notice = pa.list_(pa.struct([pa.field("label", pa.string()), *kinds, ("errors", pa.int32()), ("similarity", pa.float64())]))

    def inside(spot: dict, others: list[dict]) -> bool:
        return any(x["first_word"] < spot["first_word"] + spot["n_words"] and spot["first_word"] < x["first_word"] + x["n_words"] for x in others)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            counts = np.zeros(len(batch), np.int64)
            found: tuple[list, list] = ([[] for _ in counts], [[] for _ in counts])
            for first, end in row_blocks(offsets, _BLOCK_BYTES):
                folded, at = fold(data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first])
                starts, text = word_starts(folded), folded.tobytes()
                rows = np.searchsorted(starts, at)
                counts[first:end] = np.diff(rows)

                def place(low: int, high: int) -> tuple[int, dict] | None:
                    row = int(np.searchsorted(at, low, "right")) - 1
                    if high > at[row + 1]:
                        return None
                    word = int(np.searchsorted(starts, low))
                    return first + row, {"first_word": word - int(rows[row]), "n_words": int(np.searchsorted(starts, high)) - word}

                for words, label in exact:
                    for low in _places(text, words):
                        if (low == 0 or text[low - 1] == 32) and (spot := place(low, low + len(words))):
                            found[0][spot[0]].append({"label": label} | spot[1])
                for known in fuzzy + close:
                    for low, high, errors in known.find(text, at):
                        if spot := place(low, high):
                            if known in close and (errors == 0 or inside(spot[1], found[1][spot[0]])):
                                continue
                            alike = 1 - errors / len(known.text)
                            found[1][spot[0]].append({"label": known.label} | spot[1] | {"errors": errors, "similarity": alike})
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_words": counts, "phrases": pa.array(found[0], phrase), "notices": pa.array(found[1], notice)}
            )

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, SCHEMA)
