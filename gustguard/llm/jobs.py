"""Corpus jobs over a folder of tables; each takes ``(spark, folder)`` and returns a DataFrame.

The operators return texts, spans and plans of their own; these jobs reduce
them to one compact row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustguard.llm import archives, decontamination, identifiers, language, licenses, mixing, packing, periodic, quality, sharding, simhash, substrings, whitening
from gustguard.session import scratch_path

MIX_WEIGHTS = [5.0, 2.0, 1.0]
MIX_SHARE = 1.5
SHARDS = 40
SEQUENCE_TOKENS = 2048


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with every item and its best place."""
    found = decontamination.find_benchmark_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", F.col("matches.item_id").alias("item_ids"), "matches")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash in hexadecimal and the smallest doc_id that near-duplicate links reach."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"), MIX_WEIGHTS, MIX_SHARE)
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def shard_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard and slot in a reproducible shuffle; shard sizes differ by one row at most."""
    text = F.coalesce("text", F.lit(""))
    # The shuffle carries these digests instead of whole texts.
    digests = _table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        sharding.row_identity().alias("identity"),
    )
    return sharding.assign_shards(digests, SHARDS, identity=F.col("identity")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def rated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's rule counts, its distances from its language and the verdict."""
    rated = quality.rate_quality(_table(spark, folder, "documents"))
    return rated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "class_distance",
        "word_distance",
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and labels of each document, with a score of 1 for an exact phrase."""
    found = licenses.find_licenses(_table(spark, folder, "documents"))
    starts = F.col("phrases.first_word")
    joined = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    alike = F.greatest(F.array_max("notices.similarity"), F.when(F.size("phrases") > 0, 1.0))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.coalesce(alike, F.lit(0.0)).alias("score"),
        "notices",
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language by its text; a quarter of the documents is held out of the learning."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    profiles = language.learn_profiles(docs.where(~held_out))
    return language.predict_language(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of what is left."""
    cut = substrings.cut_repeats(_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span.end - span.start)
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def converted_archives(files: DataFrame, rank_header: str) -> DataFrame:
    """Convert ARC files (``path, content``), write WARC files and describe the records read back.

    ``rank_header`` names the HTTP header with each page's number. Of equal
    payloads, the page with the largest number is stored and the others refer to it.
    """
    spark = files.sparkSession
    number = F.regexp_extract(F.col("http_headers").cast("string"), rf"(?i)\r\n{rank_header}: (\d+)\r\n", 1)
    rank = F.when(number != "", number.cast("long"))
    folder = scratch_path(spark, "warc")
    archives.write_warc(archives.to_warc(archives.read_arc(files), rank), folder)
    field = lambda name: F.try_element_at("headers", F.lit(name))
    return archives.read_warc(spark, folder).select(
        field("X-Rank").cast("long").alias("page_id"),
        field("X-Payload-Length").cast("long").alias("payload_bytes"),
        F.regexp_replace(field("WARC-Payload-Digest"), "^sha1:", "").alias("payload_digest"),
        "record_type",
        field("X-Refers-To-Rank").cast("long").alias("refers_to"),
        field("WARC-Target-URI").alias("url"),
    )


def personal_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal identifiers in each document."""
    found = identifiers.find_identifiers(_table(spark, folder, "documents"))
    names = F.array(*[F.lit(kind) for kind in identifiers.KINDS])
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    # Removing a kind's numbers from the list tells how many there were.
    count = lambda i: F.size("base") - F.size(F.array_remove("base.kind", i))
    counts = [count(i).cast("long").alias(f"n_{kind}") for i, kind in enumerate(identifiers.KINDS)]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        listed(F.sort_array(F.concat("base", "learned"))).alias("spans"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's first eight whitened components, one row for each, with the fit's figures."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", whitening.grid_vector(F.col("embedding")).alias("x"))
    done = whitening.whiten(vectors, components=8).select("*", F.posexplode("whitened").alias("place", "value"))
    return done.select(
        "vec_id",
        (F.col("place") + 1).cast("int").alias("component"),
        "n",
        "deviation",
        F.col("value").alias("whitened"),
        F.get("explained", F.col("place")).alias("explained"),
        "identity_error",
    )


def packed_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """The training sequence and offset of each document's tokens, in pieces of at most 2048.

    ``tokenizer_file`` defaults to a file in the folder that TOKENIZER_DIR names.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack_documents(_table(spark, folder, "documents"), file, SEQUENCE_TOKENS)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Each document's periodic runs: their number, the most repetitive one, and digests of all runs and of what is left."""
    found = periodic.collapse_runs(docs)
    # The greatest struct: most periods, then the smallest start and period.
    ranked = F.transform(
        "runs", lambda r: F.struct((r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("a"), (-r["period"]).alias("b"), r["length"].alias("length"))
    )
    best = F.array_max(ranked)
    lines = F.transform("runs", lambda r: F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]))
    listed = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.a")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.b")).alias("period"),
        F.floor(F.col("best.length") * 1000 / -F.col("best.b")).alias("exponent_milli"),
        digest(listed).alias("runs_sha256"),
        digest(F.col("collapsed")).alias("collapsed_sha256"),
    )
