"""Quality rules by how far a text's histograms lie from its language's, in SQL functions only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustguard.session import materialize

WORD_BREAK = r"[ \t-\r]+"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Frequent function words of English, French, German and Spanish.
COMMON_WORDS = [
    "the", "of", "and", "to", "in", "is",
    "le", "et", "les", "des", "pour", "que",
    "der", "die", "und", "den", "von", "mit",
    "el", "los", "del", "por", "para", "con",
]
# The languages of the words above, six each, and the least share of a text's
# words that has to be in one of them to tell the text's language.
COMMON_LANGUAGES = ["en", "fr", "de", "es"]
MIN_COMMON_SHARE = 0.04
# Of the ASCII characters, all but white space and lower-case letters.
MARKED = r"[!-`{-~]+"
CLASS_BINS = 5
# Jensen-Shannon distances (0 to 1) above which a text is unlike its language.
MAX_CLASS_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.23
# Shorter texts have too few characters or words for a histogram to say much.
GUARD_CHARACTERS = 200
GUARD_WORDS = 80


def text_features(docs: DataFrame) -> DataFrame:
    """Counts of each document: ``doc_id, digest, lang`` and the numbers that the rules use.

    Null text counts as empty. ``classes`` counts white space, non-ASCII
    characters, capitals, digits with punctuation, and other characters;
    ``common`` counts each of ``COMMON_WORDS`` and all other words.
    """
    text = F.coalesce("text", F.lit(""))
    words, hashes = F.col("words"), F.col("hashes")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    read = (
        docs.select("doc_id", "lang", text.alias("text"), F.xxhash64(text).alias("digest"))
        .withColumn("words", F.array_remove(F.split("text", WORD_BREAK), ""))
        .select(
            "doc_id",
            "lang",
            "digest",
            F.length("text").alias("n_chars"),
            # A character of two bytes counts once; longer ones weigh more.
            (F.octet_length("text") - F.length("text")).alias("foreign"),
            F.length(F.array_join(words, "")).alias("word_chars"),
            F.array_join(F.regexp_extract_all("text", F.lit(MARKED), F.lit(0)), "").alias("marked"),
            lines.alias("lines"),
            F.transform(words, lambda word: F.xxhash64(word)).alias("hashes"),
        )
    )
    # Each three-word window becomes its hash and its position. After sorting,
    # equal windows are neighbours.
    windows = F.transform(
        F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - 2, F.lit(0))),
        lambda word, i: F.struct(F.xxhash64(word, F.get(hashes, i + 1), F.get(hashes, i + 2)).alias("hash"), i.alias("place")),
    )
    common = [F.xxhash64(F.lit(word)) for word in COMMON_WORDS]
    sorted_windows = read.select(
        "*", F.sort_array(windows).alias("windows"), F.filter(hashes, lambda word: word.isin(*common)).alias("known")
    )
    keys = F.col("windows")
    same = lambda x, y: F.coalesce(x["hash"] == y["hash"], F.lit(False))
    twice = F.filter(keys, lambda key, i: same(key, F.get(keys, i + 1)) | same(key, F.get(keys, i - 1)))
    covered = F.array_distinct(F.flatten(F.transform(twice, lambda key: F.array(key["place"], key["place"] + 1, key["place"] + 2))))
    upper = F.length(F.regexp_replace("marked", "[^A-Z]+", ""))
    space = F.col("n_chars") - F.col("word_chars")
    lower = F.greatest(F.col("word_chars") - F.col("foreign") - F.length("marked"), F.lit(0))
    return sorted_windows.select(
        "doc_id",
        "lang",
        "digest",
        F.size("hashes").cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"),
        F.regexp_count("marked", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(covered).cast("long").alias("n_repeat_words"),
        F.array(space, F.col("foreign"), upper, F.length("marked") - upper, lower).alias("classes"),
        F.array(
            *[F.size("known") - F.size(F.array_remove("known", word)) for word in common], F.size("hashes") - F.size("known")
        ).alias("common"),
    )


def _shares(counts: str, bins: int) -> list[Column]:
    """A histogram's bins as shares of its total; all 0 if it is empty."""
    total = F.aggregate(counts, F.lit(0), lambda x, y: x + y)
    return [F.when(total > 0, F.col(counts)[i] / total).otherwise(0.0) for i in range(bins)]


def _base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _language_by_words() -> Column:
    """The language with most of a text's common words; null if they are too few."""
    each = len(COMMON_WORDS) // len(COMMON_LANGUAGES)
    counts = [reduce(lambda x, y: x + y, [F.col("common")[k * each + i] for i in range(each)]) for k in range(len(COMMON_LANGUAGES))]
    most = F.greatest(*counts)
    first = F.coalesce(*[F.when(count == most, F.lit(lang)) for count, lang in zip(counts, COMMON_LANGUAGES)])
    return F.when(most >= MIN_COMMON_SHARE * F.col("n_words"), first)


def language_references(features: DataFrame) -> DataFrame:
    """The mean histograms of each language's distinct texts.

    Only texts above the length guards that pass the base rules count, and
    copies of a text count once, so that no copied text becomes the norm. A
    text without ``lang`` counts for the language of its common words, if any.
    """
    bins = {f"class_{i}": x for i, x in enumerate(_shares("classes", CLASS_BINS))}
    bins |= {f"word_{i}": x for i, x in enumerate(_shares("common", len(COMMON_WORDS) + 1))}
    known = features.withColumn("lang", F.coalesce("lang", _language_by_words())).where("lang is not null")
    good = known.where(_guarded() & ~_base_failed()).select("lang", "digest", *[x.alias(name) for name, x in bins.items()])
    # Copies have equal shares; a maximum of numbers is a hash aggregate.
    texts = good.groupBy("lang", "digest").agg(*[F.max(name).alias(name) for name in bins])
    means = lambda kind: F.array(*[F.avg(name) for name in bins if name.startswith(kind)])
    return texts.groupBy(F.col("lang").alias("reference_lang")).agg(
        means("class").alias("class_reference"), means("word").alias("word_reference")
    )


def _guarded() -> Column:
    return (F.col("word_chars") >= GUARD_CHARACTERS) & (F.col("n_words") >= GUARD_WORDS)


def jensen_shannon(a: Column, b: Column) -> Column:
    """Square root of the Jensen-Shannon divergence in bits: 0 for equal histograms, 1 for disjoint ones."""
    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    parts = F.zip_with(a, b, lambda x, y: part(x, y) + part(y, x))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda x, y: x + y) / 2, F.lit(0.0)))


def rate_quality(docs: DataFrame) -> DataFrame:
    """``doc_id, digest``, the rule counts, both distances and ``kept`` for every document.

    A text fails the base rules if it has fewer than ``MIN_WORDS`` words or if
    more than ``MAX_REPEATED_PERCENT`` % of them lie in repeated three-word windows.
    Of the rest, one is rejected if its character classes or common words lie
    too far from the mean of its language; texts below the length guards
    aren't compared. A text without ``lang`` is compared with the language that
    it fits best. Null and empty texts fail. Repeated rows are rated alike,
    and an empty table gives an empty result.
    """
    features = materialize(text_features(docs), "quality-features")
    # One row with all languages, which are few.
    references = language_references(features).agg(
        F.collect_list(F.struct("reference_lang", "class_reference", "word_reference")).alias("references")
    )
    own = F.when(F.col("lang").isNull(), F.col("references")).otherwise(
        F.filter("references", lambda reference: reference["reference_lang"] == F.col("lang"))
    )

    def distances(reference: Column) -> Column:
        by_class = jensen_shannon(F.col("class_shares"), reference["class_reference"])
        by_word = jensen_shannon(F.col("word_shares"), reference["word_reference"])
        return F.struct(by_class.alias("class_distance"), by_word.alias("word_distance"))

    misfit = lambda x: F.greatest(x["class_distance"] / MAX_CLASS_DISTANCE, x["word_distance"] / MAX_WORD_DISTANCE)
    ranked = F.transform(F.transform(own, distances), lambda x: F.struct(misfit(x).alias("misfit"), x.alias("distances")))
    far = (F.col("class_distance") > MAX_CLASS_DISTANCE) | (F.col("word_distance") > MAX_WORD_DISTANCE)
    return (
        features.withColumn("class_shares", F.array(*_shares("classes", CLASS_BINS)))
        .withColumn("word_shares", F.array(*_shares("common", len(COMMON_WORDS) + 1)))
        .crossJoin(F.broadcast(references))
        .withColumn("nearest", F.when(_guarded(), F.array_min(ranked)["distances"]))
        .withColumn("class_distance", F.col("nearest.class_distance"))
        .withColumn("word_distance", F.col("nearest.word_distance"))
        .withColumn("base_failed", _base_failed())
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far, F.lit(False)))
        .drop("classes", "common", "class_shares", "word_shares", "references", "nearest", "lang")
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents, with all columns, that ``rate_quality`` keeps."""
    rated = rate_quality(docs).where("kept").select(F.col("doc_id").alias("good_id"), F.col("digest").alias("good_digest"))
    # In a struct, so that no column of the documents can have the same name as one of these.
    packed = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"), "doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("digest")
    )
    same = F.col("digest").eqNullSafe(F.col("good_digest")) & F.col("doc_id").eqNullSafe(F.col("good_id"))
    return packed.join(rated, same, "left_semi").select("doc.*")
