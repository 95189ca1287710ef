"""Mix sources to target weights by Pareto order sampling, in SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustguard.session import materialize

WORD = r"[^ \t-\r]+"
RANK_BINS = 4096
# Documents of this many words or more get twice the inclusion odds of a very short one.
LONG_WORDS = 1000


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _random(seed: int) -> Column:
    """A uniform number in (0, 1) that depends on the row's content only."""
    bits = F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.col("text"), F.lit(seed)), 12)
    return (bits.cast("double") + 0.5) / F.lit(float(2**52))


def _rank_value(random: Column, size: Column) -> Column:
    """Random odds divided by inclusion odds: low values are taken first.

    The share of words that a source still needs scales all its inclusion odds
    alike and so leaves the order inside the source as it is.
    """
    odds = 1 + F.least(size / F.lit(LONG_WORDS), F.lit(1.0))
    return random / (1 - random) / odds


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Words to take from each source: ``source, source_size, target``.

    ``sizes`` has one row for each source (``source, source_size``). Sources in
    code-point order, null last, get ``weights`` in turn and share ``share``
    times all words. No target exceeds ``most`` times its source; what is
    above is shared again by weight. Sources are taken by rising ratio of
    ceiling to weight: those whose even share exceeds the ceiling stay at it.
    """
    everything = Window.partitionBy(F.lit(0))
    order = everything.orderBy(F.col("source").asc_nulls_last())
    listed = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.select(
        "source",
        "source_size",
        F.element_at(listed, (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * most).alias("ceiling"),
        (F.sum("source_size").over(everything) * share).alias("words"),
    )
    rising = everything.orderBy(F.col("ceiling") / F.col("weight"), F.col("source").asc_nulls_last())
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    after = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("words") - F.coalesce(F.sum("ceiling").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    ranked = weighed.withColumn("level", level)
    capped = F.col("level") * F.col("weight") >= F.col("ceiling")
    # The levels of free sources only fall, so the first free one has the largest.
    return ranked.withColumn("even", F.max(F.when(~capped, F.col("level"))).over(everything)).select(
        "source", "source_size", F.when(capped, F.col("ceiling")).otherwise(F.col("even") * F.col("weight")).alias("target")
    )


def mix_plan(docs: DataFrame, weights: list[float], share: float, most: float, seed: int = 11) -> DataFrame:
    """One row for each source: its size, target, whole copies and last rank value taken.

    Every document gets the whole copies in target / size. The words still
    missing are filled in rank order; the document at the edge is taken if
    that brings the total nearer. A histogram of rank values finds the edge,
    and only the rows of its bin are sorted.
    """
    sized = materialize(
        docs.select("source", word_count(F.col("text")).alias("size"), _random(seed).alias("random")).select(
            "source", "size", _rank_value(F.col("random"), F.col("size")).alias("rank")
        ),
        "mix-sizes",
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = materialize(
        source_targets(totals, weights, share, most)
        .withColumn("whole", F.floor(ratio + 1e-12).cast("long"))
        .withColumn("missing", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0))),
        "mix-targets",
    )
    binned = sized.withColumn("bin", F.floor(F.col("rank") / (1 + F.col("rank")) * RANK_BINS))
    by_source = Window.partitionBy("source").orderBy("bin")
    bins = binned.groupBy("source", "bin").agg(F.sum("size").alias("words"))
    edges = (
        bins.withColumn("before", F.sum("words").over(by_source) - F.col("words"))
        .join(plan.select(F.col("source").alias("of"), "missing"), F.col("source").eqNullSafe(F.col("of")))
        .where((F.col("before") <= F.col("missing")) & (F.col("missing") < F.col("before") + F.col("words")))
        .select("of", F.col("bin").alias("edge"), "before", "missing")
    )
    ranked = Window.partitionBy("source").orderBy("rank")
    taken = (
        binned.join(edges, F.col("source").eqNullSafe(F.col("of")) & (F.col("bin") == F.col("edge")))
        .withColumn("reached", F.col("before") + F.sum("size").over(ranked))
        .where(F.col("reached") - F.col("size") / 2 <= F.col("missing"))
        .groupBy("source")
        .agg(F.max("rank").alias("last"))
    )
    return materialize(
        plan.join(edges.select("of", "edge"), F.col("source").eqNullSafe(F.col("of")), "left")
        .drop("of")
        .join(taken.select(F.col("source").alias("of"), "last"), F.col("source").eqNullSafe(F.col("of")), "left")
        # With no row of the edge bin taken, all earlier bins still are; with no
        # edge at all, the source needs either nothing more or every document.
        .withColumn(
            "last",
            F.when(F.col("missing") <= 0, F.lit(-1.0)).otherwise(
                F.coalesce("last", (F.col("edge") / (RANK_BINS - F.col("edge"))) * (1 - 1e-12), F.lit(float("inf")))
            ),
        )
        .select("source", "source_size", "target", "whole", "last"),
        "mix-plan",
    )


def mix_sources(docs: DataFrame, weights: list[float], share: float, most: float = 2.0, seed: int = 11) -> DataFrame:
    """Each document with ``size``, its source's ``source_size`` and ``target``, and ``copies``.

    Returns ``doc`` (the input row as a struct) beside these columns, so that no
    input column clashes. Null text has size 0; null sources form one source;
    repeated rows are taken or left together. The draw depends on doc_id, text
    and ``seed`` alone. An empty table gives an empty result.
    """
    plan = mix_plan(docs, weights, share, most, seed)
    rows = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"),
        F.col("source").alias("of"),
        word_count(F.col("text")).alias("size"),
        _random(seed).alias("random"),
    )
    joined = rows.join(plan, F.col("of").eqNullSafe(F.col("source")))
    extra = (_rank_value(F.col("random"), F.col("size")) <= F.col("last")).cast("long")
    return joined.select("doc", "size", "source_size", "target", (F.col("whole") + extra).alias("copies"))
