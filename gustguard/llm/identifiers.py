"""Personal identifiers by pattern, and more of them by learned contexts, in SQL functions only."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustguard.session import materialize

KINDS = ["email", "ip", "card", "phone"]

# Each pattern starts only where a run of its characters starts and never gives
# characters back, so that long runs without a match are read once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A number that may be an identifier if its context says so.
NUMBER = r"(?<![A-Za-z0-9.])[0-9](?:[ ().-]{0,2}[0-9]){5,18}+(?![A-Za-z0-9])"
# What may be an email address if its context says so: hosts without a dot,
# non-ASCII letters, and signs spelled out, as in "name [at] host dot org".
_NAME, _DOT = r"[\p{L}\p{N}-]++", r"(?:\.|\s?[\[({]\s?(?:dot|\.)\s?[\])}]\s?|\sdot\s)"
ADDRESS = (
    r"(?i)(?:\G|(?<![\p{L}\p{N}._%+-]))[\p{L}\p{N}._%+-]++"
    rf"(?:(?:@|\s?[\[({{]\s?(?:at|@)\s?[\])}}]\s?){_NAME}(?:{_DOT}{_NAME})*+|\s(?:at|@)\s{_NAME}(?:{_DOT}{_NAME})++)"
)
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

CONTEXT = r"(\S{1,20}\s{0,2})$"
ROUNDS = 3
MIN_INSTANCES = 5
MIN_CONFIDENCE = 0.8

# Matches that are placed together.
BLOCK = 128

_FITS = "getbit(form, kind) = 1"
_PLACES = "array<struct<start:int,value:string,before:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    length = F.length(_digits(value))
    if kind == "card":
        return length.between(16, 19) & passes_luhn(_digits(value))
    return length.between(8, 15) if kind == "phone" else F.lit(True)


def _number_form(value: Column) -> Column:
    """The kinds that a number has the form of, as bits: four bytes, 12 to 19 digits or 6 to 15."""
    length = F.length(_digits(value))
    forms = {"ip": value.rlike(rf"^{_PART}(?:[ ().-]{{1,2}}{_PART}){{3}}$"), "card": length.between(12, 19), "phone": length.between(6, 15)}
    return reduce(lambda x, y: x + y, [F.when(fits, 1 << KINDS.index(kind)).otherwise(0) for kind, fits in forms.items()])


def _each(value: Column, work: Callable[[Column], Column]) -> Column:
    """``work`` on a value that is computed once, even where ``work`` uses it in a loop."""
    return F.get(F.transform(F.array(value), work), 0)


def _places(text: Column, pattern: str) -> Column:
    """Start in code points, value and the text before it of each match, from left to right.

    The pieces between matches give the positions. An array is copied whenever it
    grows, so the matches are placed in blocks of bounded length.
    """
    pieces = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")),
    )
    size = lambda piece: F.length(piece["gap"]) + F.length(piece["value"])

    def add(state: Column, piece: Column) -> Column:
        start = state["next"] + F.length(piece["gap"])
        place = F.struct(start.alias("start"), piece["value"].alias("value"), F.right(piece["gap"], F.lit(24)).alias("before"))
        return F.struct((state["next"] + size(piece)).alias("next"), F.concat(state["out"], F.array(place)).alias("out"))

    def place_block(block: Column, first: Column) -> Column:
        return F.aggregate(block, F.struct(first.alias("next"), F.array().cast(_PLACES).alias("out")), add, lambda state: state["out"])

    def place_all(matched: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(matched) - 1) / BLOCK).cast("int"))
        return _each(F.transform(numbers, lambda i: F.slice(matched, i * BLOCK + 1, F.lit(BLOCK))), place_blocks)

    def place_blocks(blocks: Column) -> Column:
        sizes = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda total, piece: total + size(piece)))
        firsts = F.aggregate(sizes, F.array(F.lit(0)), lambda out, n: F.concat(out, F.array(F.element_at(out, -1) + n)))
        # The last sum is where the text goes on after all matches.
        placed = F.zip_with(blocks, F.slice(firsts, F.lit(1), F.size(blocks)), place_block)
        return F.flatten(placed)

    matched = F.filter(pieces, lambda piece: piece["value"].isNotNull())
    return F.when(text.rlike(pattern), _each(matched, place_all)).otherwise(F.array().cast(_PLACES))


def _spans(places: Column, kind: str | None, form: Callable[[Column], Column] = lambda value: F.lit(0)) -> Column:
    context = lambda place: F.regexp_replace(F.regexp_extract(F.lower(place["before"]), CONTEXT, 1), "[0-9]", "0")
    return F.transform(
        places,
        lambda place: F.struct(
            F.lit(KINDS.index(kind) if kind else None).cast("int").alias("kind"),
            place["start"].alias("start"),
            (place["start"] + F.length(place["value"])).alias("end"),
            context(place).alias("context"),
            F.xxhash64(place["value"]).alias("instance"),
            form(place["value"]).alias("form"),
        ),
    )


def _valid_spans(text: Column, kind: str) -> Column:
    return _spans(F.filter(_places(text, PATTERNS[kind]), lambda place: _valid(kind, place["value"])), kind)


def _apart(found: DataFrame) -> DataFrame:
    """The spans of known kind, and those of unknown kind that overlap none of them."""
    spans, known = found.select("doc_id", "digest", "span.*"), F.col("kind").isNotNull()
    text = Window.partitionBy("doc_id", "digest")
    reached = F.max(F.when(known, F.col("end"))).over(text.orderBy("start"))
    following = F.min(F.when(known, F.col("start"))).over(text.orderBy(F.desc("start")))
    placed = spans.withColumn("reached", reached).withColumn("following", following)
    overlaps = F.coalesce((F.col("reached") > F.col("start")) | (F.col("following") < F.col("end")), F.lit(False))
    return placed.where(known | ~overlaps).drop("reached", "following")


def confident_contexts(found: DataFrame) -> DataFrame:
    """``context, kind`` of contexts that introduce one kind of identifier nearly always.

    ``found`` has ``context, instance, kind, form`` with a null kind for
    candidates of unknown nature, whose ``form`` has a bit for each possible
    kind. Contexts and instances form a graph. In each round a
    context's confidence in a kind is the mean belief in its distinct
    instances, and an unknown instance is believed as much as its best context.
    """
    edges = materialize(found.where("context <> ''").groupBy("context", "instance").agg(F.min("kind").alias("known"), F.max("form").alias("form")), "contexts")
    seeds = edges.where("known is not null").select("instance", F.col("known").alias("kind"), F.lit(1.0).alias("belief")).distinct()
    sizes = edges.groupBy("context").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_INSTANCES)
    beliefs = seeds
    for step in range(ROUNDS):
        sums = edges.join(beliefs, "instance").groupBy("context", "kind").agg(F.sum("belief").alias("belief"))
        contexts = sums.join(sizes, "context").select("context", "kind", (F.col("belief") / F.col("n")).alias("confidence"))
        contexts = materialize(contexts.where(F.col("confidence") >= MIN_CONFIDENCE / 2), "confidence")
        if step < ROUNDS - 1:
            unknown = edges.where("known is null").join(contexts, "context").where(_FITS)
            beliefs = seeds.union(unknown.groupBy("instance", "kind").agg(F.max("confidence")))
    return contexts.where(F.col("confidence") >= MIN_CONFIDENCE).select("context", "kind")


def find_identifiers(docs: DataFrame) -> DataFrame:
    """``doc_id, base, learned`` for every document: arrays of ``kind, start, end``.

    ``base`` has the valid matches of ``PATTERNS``, ordered by kind as in
    ``KINDS`` (its index), then start. Their contexts are the seeds from which
    ``confident_contexts`` learns; ``learned`` has numbers and
    addresses outside ``base`` that a context of a kind they can be introduces. Positions are code points, ends exclusive.
    Null and empty texts have none. Repeated rows get equal results.
    """
    text = F.coalesce("text", F.lit(""))
    base = F.concat(*[_valid_spans(F.col("text"), kind) for kind in KINDS])
    numbers = _spans(_places(F.col("text"), NUMBER), None, _number_form)
    addresses = _spans(_places(F.col("text"), ADDRESS), None, lambda value: F.lit(1 << KINDS.index("email")))
    rows = (
        docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("digest"))
        .select("doc_id", "digest", base.alias("base"), F.concat(numbers, addresses).alias("others"))
    )
    rows = materialize(rows, "identifiers")
    spans = materialize(_apart(rows.select("doc_id", "digest", F.explode(F.concat("base", "others")).alias("span"))), "spans")
    contexts = confident_contexts(spans.select("context", "instance", "kind", "form"))
    plain = lambda span: F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"))
    learned = (
        spans.where("kind is null")
        .drop("kind")
        .join(contexts, "context")
        .where(_FITS)
        .groupBy(F.col("doc_id").alias("learned_id"), F.col("digest").alias("learned_digest"))
        .agg(F.sort_array(F.collect_set(F.struct("kind", "start", "end"))).alias("learned"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("learned_id")) & (F.col("digest") == F.col("learned_digest"))
    return rows.join(learned, same, "left").select(
        "doc_id",
        F.transform("base", plain).alias("base"),
        F.coalesce("learned", F.array().cast("array<struct<kind:int,start:int,end:int>>")).alias("learned"),
    )
