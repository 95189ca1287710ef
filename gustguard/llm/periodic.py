"""Periodic runs: stretches of words that repeat the same few words at least four times."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustguard.llm.words import row_blocks, text_bytes

MIN_WORDS = 6
MIN_REPEATS = 4
_BLOCK_BYTES = 1 << 22


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(parts) if parts else np.empty(0, np.int64)


def find_runs(codes: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run of ``codes``, by start and then period.

    ``codes`` holds one number for each distinct word of each text, texts one
    after the other, the longest having ``longest`` words. A word's earlier
    occurrence at some lag extends the match on this lag's diagonal, and a
    diagonal that ends after enough matches is a run. Single words would match at
    far too many lags, so an occurrence counts only with the words that follow it:
    1, 2, 4 ... words, up to the longest possible period. Taken with at least as
    many words as the period, a place inside a run has its nearest earlier
    occurrence exactly one period back. Places whose words occur just once drop
    out, so few remain after the first steps.
    """
    found = []
    width, places, names = 1, np.arange(len(codes)), codes.astype(np.int64)
    while len(places):
        order = np.argsort(names, kind="stable")
        again = np.concatenate([[False], names[order][1:] == names[order][:-1]])
        lag = np.zeros(len(places), np.int64)
        lag[order[again]] = places[order[again]] - places[order[np.flatnonzero(again) - 1]]
        # Each diagonal's stretches of neighbouring places with the same lag.
        starts = np.flatnonzero(np.concatenate([[True], (np.diff(places) != 1) | (np.diff(lag) != 0)]))
        matched = np.diff(np.append(starts, len(places))) + width - 1
        period = lag[starts]
        length = matched + period
        # Shorter periods were found with fewer words, longer ones will be with more.
        ends = (period > width // 2) & (period <= width) & (length >= np.maximum(MIN_WORDS, MIN_REPEATS * period))
        found.append(np.stack([places[starts] - period, length, period])[:, ends])
        if width * MIN_REPEATS >= longest:
            break
        # Twice as many words: a place and the one ``width`` further on, if both occur again.
        repeated = again.copy()
        repeated[:-1] |= again[1:]
        name = np.cumsum(~again)
        alive = np.sort(order[repeated])
        named = np.empty(len(places), np.int64)
        named[order] = name
        places, names = places[alive], named[alive]
        further = np.searchsorted(places, places + width)
        kept = further < len(places)
        kept[kept] = places[further[kept]] == places[kept] + width
        names = names[kept] * (len(codes) + 1) + names[further[kept]]
        places, width = places[kept], width * 2
    start, length, period = np.concatenate(found, axis=1) if found else np.empty((3, 0), np.int64)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every document.

    Words lie between ASCII white space and are numbered from 0. ``runs`` holds
    ``start, length, period`` of every longest stretch whose words equal those
    ``period`` words before, ``period`` being its smallest one, with at least six
    words and four periods. ``collapsed`` joins by single spaces the words that
    remain when each run keeps only its first period. Null and empty texts have no
    words and an empty ``collapsed``. Repeated rows give repeated results.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            for first, end in row_blocks(offsets, _BLOCK_BYTES):
                words = [data[a:b].tobytes().split() for a, b in zip(offsets[first:end], offsets[first + 1 : end + 1])]
                sizes = np.array([len(w) for w in words], np.int64)
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                flat = pa.array([w for of_text in words for w in of_text], pa.binary())
                listed = flat.dictionary_encode()
                codes = listed.indices.to_numpy() + np.repeat(np.arange(len(words)), sizes) * len(listed.dictionary)
                start, length, period = find_runs(codes, int(sizes.max(initial=0)))
                # Depth of runs over each word, their first periods left out.
                edges = np.zeros(len(flat) + 1, np.int64)
                np.add.at(edges, start + period, 1)
                np.add.at(edges, start + length, -1)
                dropped = np.cumsum(edges)[:-1] > 0
                owner = np.searchsorted(bounds, start, "right") - 1
                columns = [start - bounds[owner], length, period]
                runs = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
                changed = set(owner.tolist())
                texts = [
                    b" ".join(w for w, gone in zip(of_text, dropped[bounds[i] :]) if not gone) if i in changed else b" ".join(of_text)
                    for i, of_text in enumerate(words)
                ]
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(first, end - first),
                    "n_words": sizes,
                    "runs": pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(words) + 1)), pa.int32()), runs),
                    "collapsed": pa.array(texts, pa.binary()).cast(pa.string()),
                })

    schema = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, schema)
