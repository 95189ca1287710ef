"""Corpus operators against plain Python versions on small rows; all texts are made up for the tests."""

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gustguard.llm import archives, components, decontamination, identifiers, language, licenses, mixing, quality, sharding, simhash, substrings

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RNG = random.Random(5)
WORDS = ["".join(RNG.choices("aeilnorst", k=RNG.randint(2, 8))) for _ in range(400)]


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


@pytest.fixture(scope="module")
def texts():
    passage, base = prose(1, 30), prose(2, 90)
    rows = [prose(i, 60 + i) for i in range(10, 22)]
    rows += [base, base, base + " tail", f"{prose(30, 40)} {passage} {prose(31, 40)}", f"{passage} {prose(32, 70)}"]
    rows += [None, "", " \n\t ", "é" * 70, "one", "a b a b a b a b", "### $$$ 12 %%%", prose(40, 30_000)]
    return [(i, text, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, None) for i, text in enumerate(rows)] + [
        (3, rows[3], "en", "s3", None),
        (None, rows[4], None, None, None),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_bytes_match_brute_force(docs, texts):
    window = substrings.WINDOW
    first: dict[bytes, int] = {}
    order = lambda row: row[0] if row[0] is not None else 2**63 - 1
    for row in sorted(texts, key=order):
        data = (row[1] or "").encode()
        for i in range(len(data) - window + 1):
            first.setdefault(data[i : i + window], order(row))
    want = Counter()
    for row in texts:
        data = (row[1] or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if first[data[i : i + window]] < order(row):
                gone[i : i + window] = b"\1" * window
        kept = bytes(itertools.compress(data, [not g for g in gone]))
        want[row[0], len(data), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()] += 1
    got = substrings.cut_repeats(docs).collect()
    assert Counter((r.doc_id, r.n_bytes, len(r.spans), r.kept_sha256) for r in got) == want


def test_equal_windows_are_the_equal_strings():
    data = np.frombuffer(b"abcabcabcabcabcabcxabcabcabcabc", np.uint8)
    at = np.arange(len(data) - 9)
    groups = substrings.equal_windows(data, at, 10)
    strings = [data[i : i + 10].tobytes() for i in at]
    for i, j in itertools.combinations(range(len(at)), 2):
        assert (groups[i] == groups[j] >= 0) == (strings[i] == strings[j])


def test_simhash_components_match_all_pairs(docs, texts):
    prints = [simhash.fingerprint((row[1] or "").encode(), 3) for row in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, j in itertools.combinations(range(len(texts)), 2):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                root[i] = root[j] = min(root[i], root[j])
    lowest = {r: min((t[0] for t, x in zip(texts, root) if x == r and t[0] is not None), default=None) for r in root}
    got = Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicate_groups(docs).collect())
    assert got == Counter((t[0], p, lowest[r]) for t, p, r in zip(texts, prints, root))
    kept = [r.doc_id for r in simhash.keep_one_of_each(docs).collect()]
    assert sorted(kept) == sorted(set(lowest.values()))


def test_tree_search_links_what_all_pairs_link():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 6, dtype=np.uint64)
    prints = np.unique([c ^ np.uint64((1 << int(a)) | (1 << int(b))) for c in centres for a, b in rng.integers(0, 12, (40, 2))])

    def groups(edges):
        root = {int(p): int(p) for p in prints}
        for _ in prints:
            for a, b in edges:
                root[a] = root[b] = min(root[a], root[b])
        return root

    a, b = simhash.tree_links(prints, 3)
    near = [(int(x), int(y)) for x, y in itertools.combinations(prints, 2) if int(x ^ y).bit_count() <= 3]
    assert groups(list(zip(a.tolist(), b.tolist()))) == groups(near)


def test_components_of_a_path_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    got = dict(components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)} | {i: 200 for i in range(200, 203)}


def test_benchmark_items_are_found_with_small_edits(spark, docs):
    item, other = prose(50, 60), prose(51, 20)
    edited = item.split()
    edited[30] = "changed"
    rows = [(1, f"{prose(60, 33)} {item} end", None, None, None), (2, " ".join(edited), None, None, None), (3, prose(61, 200), None, None, None)]
    rows += [(4, f"{prose(62, 10)}, {other.upper()}! {prose(63, 9)}", None, None, None), (5, None, None, None, None)]
    benchmark = spark.createDataFrame([(7, item), (8, other), (9, None), (10, "")], "item_id long, text string")
    tested = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: [m.item_id for m in r.matches] for r in decontamination.find_benchmark_items(tested, benchmark).collect()}
    assert found == {1: [7], 2: [7], 4: [8]}
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(tested, benchmark).collect()) == [3, 5]
    assert decontamination.find_benchmark_items(docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("words, changes", [(63, 1), (127, 2), (300, 6)])
def test_long_items_are_found_wherever_words_change(words, changes):
    encode = lambda texts: decontamination.text_bytes(pa.array([text.encode() for text in texts]))
    item = prose(70 + words, words).split()
    index = decontamination.ItemIndex([1], pa.array([" ".join(item).encode()]))
    missed = []
    for offset, first in itertools.product(range(64), range(5, words // changes - 5, 3)):
        edited = list(item)
        for i in range(changes):
            edited[first + i * (words // changes)] = f"changed{i}"
        folded, at = decontamination.fold(*encode([" ".join([*prose(71, offset).split(), *edited, *prose(72, 64).split()])]))
        starts = decontamination.word_starts(folded)
        if not list(index.matches(decontamination.word_hashes(folded, starts), np.searchsorted(starts, at))):
            missed.append((offset, first))
    assert missed == []


def test_benchmark_in_parts_gives_one_row_a_document(spark, monkeypatch):
    items = [(i, prose(80 + i, 20)) for i in range(8)]
    text = " ".join(item for _, item in items)
    docs = spark.createDataFrame([(1, text, None, None, None)] * 2 + [(2, items[3][1], None, None, None), (None, text, None, None, None)], SCHEMA)
    find = lambda: sorted(map(repr, decontamination.find_benchmark_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()))
    whole = find()
    monkeypatch.setattr(decontamination, "INDEX_BYTES", 300)
    assert len(whole) == 4 and find() == whole


def test_mix_reaches_targets_and_repeats(spark):
    rows = [(i, prose(i, 20 + i % 50), None, ["a", "b", "c", None][i % 4 if i % 8 else 0], None) for i in range(1200)]
    docs = spark.createDataFrame(rows, SCHEMA)
    draw = lambda df: sorted((r.doc.doc_id, r["size"], r.copies, r.doc.source or "", r.source_size, r.target) for r in mixing.mix_sources(df, [5.0, 2.0, 1.0], 1.5).collect())
    mixed = draw(docs)
    assert mixed == draw(docs.repartition(7))
    sizes = {source: next(m[4] for m in mixed if m[3] == source) for source in ("a", "b", "c", "")}
    # Even shares by weight, with what is above twice a source's size shared again.
    weights, target, free = {"a": 5, "b": 2, "c": 1, "": 5}, {}, dict(sizes)
    while free:
        words = 1.5 * sum(sizes.values()) - sum(target.values())
        share = {s: words * weights[s] / sum(weights[x] for x in free) for s in free}
        over = [s for s in free if share[s] > 2 * sizes[s]]
        target |= {s: 2 * sizes[s] for s in over} if over else share
        free = {s: n for s, n in free.items() if s not in target}
    for source, size in sizes.items():
        own = [m for m in mixed if m[3] == source]
        assert own[0][5] == pytest.approx(target[source])
        assert abs(sum(m[1] * m[2] for m in own) - target[source]) <= 40
        assert max(m[2] for m in own) <= 2


def test_shards_differ_by_one_row_and_have_no_gaps(docs, texts):
    layout = lambda df: sorted((r.shard, r.slot, r.doc_id or -1) for r in sharding.assign_shards(df, 4).collect())
    placed = layout(docs)
    assert placed == layout(docs.repartition(3))
    counts = Counter(shard for shard, _, _ in placed)
    assert sum(counts.values()) == len(texts) and max(counts.values()) - min(counts.values()) <= 1
    assert [slot for _, slot, _ in placed] == [slot for shard in sorted(counts) for slot in range(counts[shard])]
    for total in (1, 2, 5, 1000):
        assert sorted(sharding.permute(np.arange(total), total, 9)) == list(range(total))


def test_quality_counts_match_plain_python(docs, texts):
    def counts(text):
        words = re.findall("[^ \t-\r]+", text)
        seen = Counter(zip(words, words[1:], words[2:]))
        places = {i + k for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(places)

    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in quality.rate_quality(docs).collect())
    assert got == Counter((row[0], *counts(row[1] or "")) for row in texts)


def test_long_text_has_no_false_repeats(spark):
    # Made-up words: the hashes of both windows before the x's agree in their lower 44 bits.
    text = "w3424540 p q w5404100 p q" + " x" * 600_000
    rated = quality.rate_quality(spark.createDataFrame([(1, text, "en", None, None)], SCHEMA)).first()
    assert (rated.n_words, rated.n_repeat_words) == (600_006, 600_000)


def test_copied_junk_does_not_become_the_norm(spark):
    # Made-up prose, and a made-up junk text that is copied to half of all rows.
    rows = [(i, prose(i, 120), "en", None, None) for i in range(30)]
    junk = [(100 + i, prose(99, 150).upper(), "en", None, None) for i in range(30)]
    kept = {r.doc_id for r in quality.rate_quality(spark.createDataFrame(rows + junk, SCHEMA)).where("kept").collect()}
    assert kept == set(range(30))


@pytest.mark.parametrize("named", [True, False])
def test_texts_without_language_fit_one_language(spark, named):
    # Made-up texts: the common words of one language among made-up prose.
    common = {lang: quality.COMMON_WORDS[6 * i : 6 * i + 6] for i, lang in enumerate(["en", "fr", "de", "es"])}
    make = lambda lang, seed: " ".join(f"{a} {b}" for a, b in zip(prose(seed, 80).split(), random.Random(seed).choices(common[lang], k=80)))
    rows = [(i, make(lang, i), lang if named and i % 5 else None, None, None) for i, lang in enumerate(["en", "en", "en", "fr", "de", "es"] * 10)]
    junk = [(100, prose(99, 150).upper(), None, None, None)]
    kept = {r.doc_id for r in quality.rate_quality(spark.createDataFrame(rows + junk, SCHEMA)).where("kept").collect()}
    assert kept == set(range(60))


def test_license_places_and_fuzzy_notice(spark):
    rows = ["MIT, License: see the Apache\nLicense", "Released under the MIT Licence", "smit license", None, "Licensed under the GNU General Public License"]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.find_licenses(docs).collect()}
    assert [(p.label, p.first_word) for p in found[0].phrases] == [("mit", 0), ("apache", 4)]
    assert found[1].phrases == [] and [n.label for n in found[1].notices] == ["mit"]
    assert found[2].phrases == [] and found[3].n_words == 0
    assert [(p.label, p.first_word) for p in found[4].phrases] == [("gpl", 4)]


def test_license_phrases_with_one_error(spark):
    rows = ["Apache Licence 2.0", "under MIT Licence", "General Public Licence", "the git license", "MIT License", "Apache Lizenzen", "is MIT licensed"]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.find_licenses(docs).collect()}
    assert [[n.label for n in found[i].notices] for i in range(7)] == [["apache"], ["mit"], ["gpl"], [], [], [], ["mit"]]
    assert [len(found[i].phrases) for i in range(7)] == [0, 0, 0, 0, 1, 0, 0]


def test_languages_are_told_apart(spark):
    letters = {"xx": "aeioutnsr", "yy": "kzwyjxqgb"}
    make = lambda lang, seed: " ".join("".join(random.Random(f"{lang}{seed}{w}").choices(letters[lang], k=5)) for w in range(30))
    rows = [(i, make(lang, i), lang) for i, lang in enumerate(["xx", "yy"] * 20)] + [(90, None, "xx"), (91, "12 !", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language.learn_profiles(docs.where("doc_id < 20"))
    got = {r.doc_id: r.lang_pred for r in language.predict_language(docs, profiles).collect()}
    assert got == {i: lang for i, _, lang in rows[:-2]} | {90: "und", 91: "und"}


def test_identifiers_and_learned_contexts(spark):
    # Invented identifiers; the last text's number is known by its context alone.
    calls = [f"text {'é' * i} hotline +1 (256) 555-{1000 + i} now" for i in range(20)]
    rows = [*calls, "ask hotline 256 555 7777 now", "a.b@mail.example.com_c@x.example.org 1.2.3.4 999.1.1.1, 4111 1111 1111 1111", None, ""]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: r for r in identifiers.find_identifiers(docs).collect()}
    assert [tuple(s) for s in found[3].base] == [(3, 17, 34)]
    assert [tuple(s) for s in found[20].learned] == [(3, 12, 24)]
    assert [tuple(s) for s in found[21].base] == [(0, 0, 20), (0, 20, 36), (1, 37, 44), (2, 56, 75)]
    assert found[22].base == found[23].base == []


def test_contexts_label_only_what_has_their_form(spark):
    # Invented addresses and numbers, which only their contexts make identifiers.
    known = [f"write e-mail: user{chr(97 + i)}@mail.example.org now" for i in range(20)] + [f"hotline +1 (256) 555-{1000 + i} now" for i in range(20)]
    others = ["user@localhost", "name [at] example.com", "name at example dot com", "jo@bücher.example", "256 555 7777"]
    rows = known + [f"e-mail: {other} now" for other in others] + ["hotline me@localhost now", "look at example.com"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.learned] for r in identifiers.find_identifiers(docs).collect()}
    assert [found[40 + i] for i in range(4)] == [[(0, 8, 8 + len(other))] for other in others[:4]]
    assert found[44] == found[45] == found[46] == []


def test_archive_versions_round_trip(spark, tmp_path):
    def arc(version, pages):
        block = b"%d 0 test\nfields\n" % version
        out = b"filedesc://t 0.0.0.0 20080430204825 text/plain %d\n%b\n" % (len(block), block)
        for number, body in pages:
            body = b"HTTP/1.1 200 OK\r\nX-Page: %d\r\n\r\n" % number + body
            extra = b" 200 - - 0 t" if version == 2 else b""
            out += b"http://x.example/a b 192.0.2.1 20080430204825 text/html%b %d\n%b\n" % (extra, len(body), body)
        return bytearray(out)

    pages = [(1, b"same"), (5, b"same"), (2, b""), (3, "é\r\n\r\nWARC/1.1\r\n".encode()), (4, b"same")]
    files = spark.createDataFrame([("a", arc(1, pages[:2])), ("b", arc(2, pages[2:])), ("c", None)], "path string, content binary")
    captures = archives.read_arc(files)
    rank = "cast(regexp_extract(cast(http_headers as string), 'X-Page: ([0-9]+)', 1) as long)"
    archives.write_warc(archives.to_warc(captures, F.expr(rank)), str(tmp_path / "warc"))
    got = {int(r.headers["X-Rank"]): r for r in archives.read_warc(spark, str(tmp_path / "warc")).collect()}
    assert captures.count() == 5 and {n: r.record_type for n, r in got.items()} == {1: "revisit", 4: "revisit", 5: "response", 2: "response", 3: "response"}
    assert got[3].payload == pages[3][1] and got[1].headers["WARC-Refers-To"] == got[5].headers["WARC-Record-ID"]
    with pytest.raises(ValueError):
        list(archives.arc_records(archives.open_archive(b"http://x.example 192.0.2.1 20080430204825 text/html 99\nshort")))


def test_operators_accept_an_empty_table(spark, empty):
    benchmark = spark.createDataFrame([(1, prose(3, 20))], "item_id long, text string")
    results = [
        substrings.cut_repeats(empty), simhash.near_duplicate_groups(empty), decontamination.find_benchmark_items(empty, benchmark),
        mixing.mix_sources(empty, [1.0], 1.5), sharding.assign_shards(empty, 3), quality.rate_quality(empty),
        licenses.find_licenses(empty), identifiers.find_identifiers(empty), language.predict_language(empty, language.learn_profiles(empty)),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_stages_keep_columns_that_share_their_names(spark, docs, tmp_path):
    clash = ["digest", "rank", "bucket", "size", "doc", "position", "target", "copies", "bits"]
    wide = docs.selectExpr("*", *[f"doc_id as {name}" for name in clash])
    spark.createDataFrame([(1, prose(1, 30))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        wide = stage(spark, wide, str(tmp_path))
        assert set(clash) <= set(wide.columns), name
        wide = spark.createDataFrame(wide.collect(), wide.schema)
    assert wide.count() > 0
