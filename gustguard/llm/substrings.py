"""Remove byte strings that an earlier document has already, by a depth-limited radix sort."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustguard.llm.words import mix, row_blocks, text_bytes

WINDOW = 50
# A window is dealt out by the smallest hash among its strings of the first length.
# Where too many runs share that one, the next length parts them.
SEEDS = (12, 24, 36, WINDOW)
# Text that may meet in one sorting task because of one seed.
CROWD_BYTES = 4 << 20
_MOST_CROWDS = 1 << 22
# One run in so many, chosen by its content, stands for the others when crowds are measured.
SKETCH = 256
# Text that one sorting task and one cutting task should hold.
TASK_BYTES = 16 << 20
_BLOCK_BYTES = 12 << 20
# Arrays of this many steps stay in a core's cache.
_STEP = 1 << 15
_SORTED_AT_ONCE = 1 << 20

# A doc_id need not be unique, so the low half of a hash of the row stands beside it.
_ENTRY = np.dtype([("doc_id", "<i8"), ("tag", "<u4"), ("start", "<i4"), ("length", "<i4")])


def _digits(data: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """``size`` bytes from each position as a big-endian number."""
    out = data[at].astype(np.uint64)
    for i in range(1, size):
        out = (out << np.uint64(8)) | data[at + i]
    return out


def equal_windows(data: np.ndarray, at: np.ndarray, depth: int = WINDOW) -> np.ndarray:
    """A group number for each position: equal where the next ``depth`` bytes are, -1 where no other's are.

    Suffixes are ordered by their first digit, then each group of equal ones
    by the next digit, most significant first and through ``depth`` bytes
    only. A suffix alone in its group needs no further pass.
    """
    groups = np.full(len(at), -1, np.int64)
    alive, prefix, read = np.arange(len(at), dtype=np.int32), np.zeros(len(at), np.uint64), 0
    while len(alive):
        # The first digit has eight bytes, later ones four beside the group's number.
        size = min(8 if not read else 4, depth - read)
        keys = (prefix << np.uint64(32) if read else prefix) | _digits(data, at[alive] + read, size)
        order = np.argsort(keys)
        keys, alive = keys[order], alive[order]
        first = np.concatenate([[True], keys[1:] != keys[:-1]])
        shared = ~(first & np.concatenate([first[1:], [True]]))
        alive, prefix = alive[shared], np.cumsum(first)[shared].astype(np.uint64)
        read += size
        if read == depth:
            groups[alive] = prefix
            break
    return groups


def _lowest_seeds(part: np.ndarray, length: int) -> np.ndarray:
    """The smallest hash among the strings of ``length`` bytes inside each window."""
    data = part.astype(np.uint64)
    twos = (data[:-1] << np.uint64(8)) | data[1:]
    fours = (twos[:-2] << np.uint64(16)) | twos[2:]
    eights = (fours[:-4] << np.uint64(32)) | fours[4:]
    short, count = SEEDS[0], len(part) - length + 1
    pieces = mix(eights[: len(part) - short + 1] + mix(fours[8 : 8 + len(part) - short + 1]))
    low = pieces[:count]
    for at in [*range(short, length - short, short), length - short] if length > short else ():
        low = mix(low * np.uint64(3) + pieces[at : at + count])
    reach, wide = 1, WINDOW - length + 1
    while reach * 2 <= wide:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    return np.minimum(low[: len(low) - (wide - reach)], low[wide - reach :])


def _part_crowds(part: np.ndarray, at: np.ndarray, values: np.ndarray, crowds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs that begin at ``at``, those with a crowded seed parted by seeds of ``length`` bytes."""
    crowded = crowds[np.minimum(np.searchsorted(crowds, values), len(crowds) - 1)] == values
    if not crowded.any():
        return at, values
    counts = np.diff(np.concatenate([at, [len(part) - WINDOW + 1]]))[crowded]
    # The windows of each crowded run, and behind them the bytes that the last one reaches.
    sizes = counts + WINDOW - 1
    firsts = np.cumsum(sizes) - sizes
    inside = np.arange(int(sizes.sum())) - np.repeat(firsts, sizes)
    source = np.repeat(at[crowded], sizes) + inside
    low = _lowest_seeds(part[source], length)
    begins = np.concatenate([[True], low[1:] != low[:-1]]) | (inside[: len(low)] == 0)
    begins &= (inside < np.repeat(counts, sizes))[: len(low)]
    begins = np.flatnonzero(begins)
    at, values = np.concatenate([at[~crowded], source[begins]]), np.concatenate([values[~crowded], low[begins]])
    order = np.argsort(at)
    return at[order], values[order]


def window_runs(data: np.ndarray, offsets: np.ndarray, crowds: Sequence[np.ndarray] = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and smallest seed hash of each run.

    A run is a stretch of neighbouring windows inside one row that share their
    smallest seed hash. ``crowds`` has, for each seed length but the last, the
    sorted hashes whose windows take a longer seed. The hash depends on a
    window's bytes and on ``crowds`` alone, so equal windows always meet where
    runs are dealt out by it.
    """
    total = len(data) - WINDOW + 1
    if total <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    breaks, values = [], []
    for start in range(0, total, _STEP):
        part = data[start : start + _STEP + WINDOW - 1]
        low = _lowest_seeds(part, SEEDS[0])
        at = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
        found = low[at]
        for known, length in zip(crowds, SEEDS[1:]):
            at, found = _part_crowds(part, at, found, known, length)
        breaks.append(at + start)
        values.append(found)
    breaks, values = np.concatenate(breaks), np.concatenate(values)
    # Rows' own starts and their last windows end runs as well.
    lengths = np.diff(offsets)
    long = lengths >= WINDOW
    inner = np.unique(np.concatenate([breaks, offsets[:-1][long], offsets[1:][long] - WINDOW + 1]))
    inner = inner[inner < total]
    row = np.searchsorted(offsets, inner, "right") - 1
    whole = inner + WINDOW <= offsets[row + 1]
    counts = np.diff(np.concatenate([inner, [total]]))
    return inner[whole], counts[whole], values[np.searchsorted(breaks, inner[whole], "right") - 1]


def _seed_loads(batch: pa.RecordBatch, crowds: Sequence[np.ndarray], one_in: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Seed hashes of a batch and the bytes of the different runs that have them, as a sketch."""
    data, offsets = text_bytes(batch["text"])
    for low, high in row_blocks(offsets, _BLOCK_BYTES):
        part, at = data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        starts, counts, hashes = window_runs(part, at, crowds)
        ends = starts + counts + WINDOW - 1
        content = hashes
        for edge in (starts, starts + 8, ends - 16, ends - 8):
            content = mix(content * np.uint64(3) + _digits(part, edge, 8))
        chosen = np.flatnonzero(content <= np.uint64((2**64 - 1) // one_in))
        # Runs that repeat inside a block travel once.
        chosen = chosen[np.unique(content[chosen], return_index=True)[1]]
        seeds, code = np.unique(hashes[chosen], return_inverse=True)
        yield seeds, np.bincount(code, (ends - starts)[chosen], len(seeds)).astype(np.int64) * one_in


def crowded_seeds(texts: DataFrame, limit: int, one_in: int = SKETCH) -> list[np.ndarray]:
    """For each seed length, the sorted hashes whose runs hold more than about ``limit`` bytes.

    Every text is read once for each length that has such seeds, and once more.
    The answer shapes tasks only, never the result.
    """
    crowds: list[np.ndarray] = []
    while len(crowds) < len(SEEDS) - 1:

        def loads(batches: Iterator[pa.RecordBatch], known: tuple[np.ndarray, ...] = tuple(crowds)) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for seeds, size in _seed_loads(batch, known, one_in):
                    yield pa.record_batch({"seed": seeds.view(np.int64), "bytes": size})

        found = texts.select("text").mapInArrow(loads, "seed long, bytes long").groupBy("seed").agg(F.sum("bytes").alias("bytes"))
        seeds = found.where(F.col("bytes") > limit).select("seed").toArrow()["seed"].to_numpy().view(np.uint64)
        # Those parted already have longer seeds now, so every hash found is of the newest length.
        if not len(seeds):
            break
        crowds.append(np.sort(seeds))
    return crowds


def _slices(text: bytes, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
    for first in range(0, len(starts), 1 << 15):
        part = slice(first, first + (1 << 15))
        for start, end in zip(starts[part].tolist(), ends[part].tolist()):
            yield text[start:end]


def _lowest_owner(runs: Iterable[bytes], doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Number of each distinct run, the smallest doc_id that has it, and the runs by number."""
    numbers: dict[bytes, int] = {}
    code = np.fromiter((numbers.setdefault(run, len(numbers)) for run in runs), np.int64, len(doc_ids))
    owner = np.full(len(numbers), np.iinfo(np.int64).max)
    np.minimum.at(owner, code, doc_ids)
    return code, owner, list(numbers)


def _pack(entries: np.ndarray, runs: Iterable[bytes] = ()) -> bytes:
    # Neighbours mostly come from the same document: differences compress well.
    steps = np.diff(entries["doc_id"], prepend=0).astype("<i8")
    columns = b"".join(np.ascontiguousarray(entries[name]).tobytes() for name in _ENTRY.names[1:])
    head = np.array([len(entries)], "<i8").tobytes()
    return zstandard.compress(b"".join([head, steps.tobytes(), columns, *runs]), 3)


def _unpack(packed: bytes) -> tuple[np.ndarray, bytes]:
    data = zstandard.decompress(packed)
    count, at = int(np.frombuffer(data, "<i8", 1)[0]), 8
    entries = np.empty(count, _ENTRY)
    for name in _ENTRY.names:
        column = np.frombuffer(data, _ENTRY[name], count, at)
        entries[name], at = np.cumsum(column) if name == "doc_id" else column, at + column.nbytes
    return entries, data[at:]


def _by_bucket(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(bucket, kind="stable")
    starts = np.flatnonzero(np.concatenate([[len(order) > 0], bucket[order][1:] != bucket[order][:-1]]))
    for part in np.split(order, starts[1:]) if len(order) else ():
        yield int(bucket[part[0]]), part


def _target(tags: np.ndarray, buckets: int) -> np.ndarray:
    return (tags % np.uint32(buckets)).astype(np.int64)


def _new_rows(entries: np.ndarray) -> np.ndarray:
    doc_id, tag = entries["doc_id"], entries["tag"]
    return np.concatenate([[len(entries) > 0], (doc_id[1:] != doc_id[:-1]) | (tag[1:] != tag[:-1])])


def _merged(entries: np.ndarray) -> np.ndarray:
    """Overlapping and touching stretches of one row joined."""
    if not len(entries):
        return entries
    entries = entries[np.lexsort((entries["start"], entries["tag"], entries["doc_id"]))]
    ends = entries["start"].astype(np.int64) + entries["length"]
    row = np.cumsum(_new_rows(entries))
    reach = np.maximum.accumulate(ends + (row << 32)) - (row << 32)
    first = np.concatenate([[True], (row[1:] != row[:-1]) | (entries["start"][1:] > reach[:-1])])
    out = entries[first]
    last = np.concatenate([np.flatnonzero(first)[1:] - 1, [len(entries) - 1]])
    out["length"] = reach[last] - out["start"]
    return out


def _covered(found: np.ndarray, buckets: int) -> Iterator[tuple[int, bytes]]:
    found = _merged(found)
    for bucket, part in _by_bucket(_target(found["tag"], buckets)):
        yield bucket, _pack(found[part])


def _deal_runs(batch: pa.RecordBatch, buckets: int, crowds: list[np.ndarray]) -> Iterator[tuple[int, int, bytes]]:
    """A batch's runs by sorting bucket, and what the batch alone shows to be covered."""
    batch = batch.take(pc.sort_indices(batch["doc_id"]))
    data, offsets = text_bytes(batch["text"])
    doc_ids, tags = batch["doc_id"].to_numpy(), batch["tag"].to_numpy()
    for low, high in row_blocks(offsets, _BLOCK_BYTES):
        part, at = data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        starts, counts, hashes = window_runs(part, at, crowds)
        row = np.searchsorted(at, starts, "right") - 1
        entries = np.empty(len(starts), _ENTRY)
        entries["doc_id"], entries["tag"] = doc_ids[low + row], tags[low + row]
        entries["start"], entries["length"] = starts - at[row], counts + WINDOW - 1
        text = part.tobytes()
        ends = starts + counts + WINDOW - 1
        code, owner, _ = _lowest_owner(_slices(text, starts, ends), entries["doc_id"])
        known = entries["doc_id"] > owner[code]
        for bucket, packed in _covered(entries[known], buckets):
            yield bucket, 1, packed
        # Copies in later documents are settled; the smallest doc_id speaks for them.
        open_ = np.flatnonzero(~known)
        for bucket, chosen in _by_bucket((hashes[open_] % np.uint64(buckets)).astype(np.int64)):
            chosen = open_[chosen]
            yield bucket, 0, _pack(entries[chosen], _slices(text, starts[chosen], ends[chosen]))


def _match_runs(packed: list[bytes], buckets: int) -> Iterator[tuple[int, bytes]]:
    """Stretches of a sorting bucket's runs that a document with a smaller doc_id has as well."""
    parts, runs = [], []
    for entries, text in map(_unpack, packed):
        ends = np.cumsum(entries["length"], dtype=np.int64)
        runs += _slices(text, ends - entries["length"], ends)
        parts.append(entries)
    if not parts:
        return
    entries = np.concatenate(parts)
    code, owner, distinct = _lowest_owner(runs, entries["doc_id"])
    del runs
    found = [entries[entries["doc_id"] > owner[code]]]
    data = np.frombuffer(b"".join(distinct), np.uint8)
    lengths = np.fromiter(map(len, distinct), np.int64, len(distinct))
    del distinct
    firsts = np.cumsum(lengths) - lengths
    valid = np.ones(len(data) + 1, bool)
    for back in range(1, WINDOW):
        valid[firsts + lengths - back] = False
    windows = np.flatnonzero(valid[: len(data)]).astype(np.int32)
    # The leading byte parts the windows first, so that few of them are sorted at once.
    lead = data[windows]
    amount = np.cumsum(np.bincount(lead, minlength=256))
    part_of = (amount // _SORTED_AT_ONCE)[lead]
    late = []
    for part in np.unique(part_of):
        at = windows[part_of == part]
        groups = equal_windows(data, at)
        at, groups = at[groups >= 0], groups[groups >= 0]
        owners = owner[np.searchsorted(firsts, at, "right") - 1]
        lowest = np.full(int(groups.max(initial=-1)) + 1, np.iinfo(np.int64).max)
        np.minimum.at(lowest, groups, owners)
        late.append(at[owners > lowest[groups]])
    at = np.sort(np.concatenate([np.empty(0, np.int32), *late]))
    run = np.searchsorted(firsts, at, "right") - 1
    inside = at - firsts[run]
    # Neighbouring windows make one stretch of the run.
    begins = np.concatenate([[len(run) > 0], (run[1:] != run[:-1]) | (inside[1:] != inside[:-1] + 1)])
    begin = np.flatnonzero(begins)
    end = np.concatenate([begin[1:], [len(run)]]) - 1 if len(begin) else begin
    # They hold for each place of the run in its owner.
    own = np.flatnonzero(entries["doc_id"] == owner[code])
    own = own[np.argsort(code[own], kind="stable")]
    low, high = np.searchsorted(code[own], run[begin]), np.searchsorted(code[own], run[begin], "right")
    many = high - low
    pick = own[np.repeat(low - np.cumsum(many) + many, many) + np.arange(int(many.sum()))]
    stretch = entries[pick]
    stretch["start"] += np.repeat(inside[begin], many).astype(np.int32)
    stretch["length"] = np.repeat(inside[end] - inside[begin] + WINDOW, many)
    yield from _covered(np.concatenate([*found, stretch]), buckets)


def _pack_rows(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _cut(docs: pa.Table, packed: list[bytes]) -> pa.Table:
    """The documents of one cutting bucket without their covered stretches."""
    found = _merged(np.concatenate([np.empty(0, _ENTRY), *[_unpack(p)[0] for p in packed]]))
    starts = np.flatnonzero(_new_rows(found)).tolist()
    rows = {(int(found["doc_id"][s]), int(found["tag"][s])): slice(s, e) for s, e in zip(starts, [*starts[1:], len(found)])}
    kept, removed, spans = [], [], []
    for order, tag, text in zip(*(docs[c].to_pylist() for c in ("order", "tag", "text"))):
        text = text or b""
        own = found[rows.get((order, tag), slice(0))]
        ends = own["start"] + own["length"]
        kept.append(b"".join(text[s:e] for s, e in zip([0, *ends.tolist()], [*own["start"].tolist(), len(text)])))
        removed.append(int(own["length"].sum()))
        spans.append([{"start": s, "end": e} for s, e in zip(own["start"].tolist(), ends.tolist())])
    return pa.table({
        "doc_id": docs["doc_id"],
        "n_bytes": pa.array([k + len(x) for k, x in zip(removed, kept)], pa.int64()),
        "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        "kept": pa.array(kept, pa.binary()),
        "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string()),
    })


def cut_repeats(docs: DataFrame, crowd_bytes: int = CROWD_BYTES) -> DataFrame:
    """``doc_id, n_bytes, spans, kept, kept_sha256`` for every document.

    Each byte goes that lies in a ``WINDOW``-byte string which also starts in a
    document with a smaller doc_id. ``spans`` has the removed stretches of the
    UTF-8 text, ``kept`` the other bytes. Null text is empty. Rows with equal
    doc_ids take nothing from each other, and a null doc_id counts as the largest.

    Windows are dealt out in runs by a hash of their content. Runs that repeat
    inside a batch travel once, so a passage that a third of all documents
    share arrives once from each batch, and each task sorts about ``TASK_BYTES``.
    A phrase with many surroundings would still bring all of them to one task:
    where a seed's runs hold over ``crowd_bytes``, longer seeds deal them out.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-3 * size // TASK_BYTES))
    targets = max(1, -(-size // TASK_BYTES))
    largest = np.iinfo(np.int64).max
    order = F.coalesce(F.col("doc_id"), F.lit(int(largest)))
    read = docs.select(
        "doc_id", order.alias("order"), F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).bitwiseAND(F.lit(2**32 - 1)).alias("tag"), F.col("text").cast("binary").alias("text")
    )

    # Runs hold about 3.5 times the text, which bounds the number of crowded seeds.
    crowds = docs.sparkSession.sparkContext.broadcast(crowded_seeds(read, max(crowd_bytes, 4 * size // _MOST_CROWDS)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, kind, packed in _deal_runs(batch, buckets, crowds.value):
                yield pa.record_batch({"bucket": [bucket], "kind": [kind], "packed": pa.array([packed], pa.binary())})

    def match(table: pa.Table) -> pa.Table:
        kinds, packed = table["kind"].to_pylist(), table["packed"].to_pylist()
        settled = [p for k, p in zip(kinds, packed) if k]
        found = list(_covered(np.concatenate([np.empty(0, _ENTRY), *[_unpack(p)[0] for p in settled]]), targets))
        found += _match_runs([p for k, p in zip(kinds, packed) if not k], targets)
        names, kinds = [b for b, _ in found], [1] * len(found)
        return pa.table({"bucket": pa.array(names, pa.int64()), "kind": pa.array(kinds, pa.int64()), "packed": pa.array([p for _, p in found], pa.binary())})

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, rows in _by_bucket(_target(batch["tag"].to_numpy().astype(np.uint32), targets)):
                yield pa.record_batch({"bucket": [bucket], "kind": [0], "packed": pa.array([_pack_rows(batch.take(pa.array(rows)))], pa.binary())})

    def cut(table: pa.Table) -> pa.Table:
        kinds, packed = table["kind"].to_pylist(), table["packed"].to_pylist()
        texts = [pa.ipc.open_stream(p).read_all() for k, p in zip(kinds, packed) if not k]
        return _cut(pa.concat_tables(texts), [p for k, p in zip(kinds, packed) if k])

    dealt = "bucket long, kind long, packed binary"
    runs = read.select(F.col("order").alias("doc_id"), "tag", "text").mapInArrow(deal, dealt)
    covered = runs.groupBy("bucket").applyInArrow(match, dealt)
    # Packed texts take about half the room of single ones in the shuffle.
    return (
        read.mapInArrow(send, dealt)
        .union(covered)
        .groupBy("bucket")
        .applyInArrow(cut, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary, kept_sha256 string")
    )
