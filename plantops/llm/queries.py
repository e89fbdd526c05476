"""The corpus jobs: each reads its tables whole and returns one row per document or page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantops.llm import class_lm, licenses, mixing, quality_model, quality_rules, sharding, warc
from plantops.llm.collocations import collocations
from plantops.llm.decontaminate import find_leaks
from plantops.llm.html_text import extract_text
from plantops.llm.lexical_search import rank_documents
from plantops.llm.near_duplicates import near_duplicate_groups
from plantops.llm.scratch import new_folder, store
from plantops.llm.simhash import simhash_groups


def read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def license_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """License phrases and notices in every document, with where the phrases stand.

    ``score`` is the largest part of any phrase or notice that the text holds.
    """
    docs = (read(spark, source_dir, "documents")
            .select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("_text")))
    spans = licenses.license_spans(docs, ["doc_id", "_text"])
    phrase = lambda value: F.when(F.col("exact"), value)
    joined = lambda labels: F.array_join(F.sort_array(F.collect_set(labels)), ",")
    found = spans.groupBy("doc_id", "_text").agg(
        F.sum(phrase(F.col("places"))).alias("n_base"),
        F.min(phrase(F.col("first_word"))).cast("long").alias("first_word"),
        F.max(phrase(F.col("last_word"))).cast("long").alias("last_word"),
        joined(phrase(F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"),
        F.max("cover").alias("score"))
    n_words = F.size(licenses.words(F.col("text"), licenses.SEPARATORS)).cast("long").alias("n_words")
    every, found = docs.select("doc_id", "_text", n_words).alias("d"), found.alias("f")
    same = F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("d._text") == F.col("f._text"))
    return every.join(found, same, "left").select(
        "d.doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def shard_documents(spark: SparkSession, source_dir: str, n_shards: int = 24) -> DataFrame:
    """Every document's shard and its slot there; shards have nearly equal bytes."""
    sized = sharding.with_sizes(read(spark, source_dir, "documents"), overhead=8)
    rows = store(sized.select("doc_id", "size", "text_crc32"), "document-sizes")
    return sharding.assign_shards(rows, n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, source_dir: str, min_words: int = 50, max_repeat: float = 0.5) -> DataFrame:
    """Word counts of every document and whether it is worth keeping.

    A text fails outright when it has few words or mostly repeated ones; the rest
    is up to the rules whose cutoffs the labelled documents settle.
    """
    docs = read(spark, source_dir, "documents").select("doc_id", "text", "lang")
    counted = store(quality_rules.text_counts(docs).drop("text"), "text-counts")
    levels = quality_rules.safe_levels(counted, read(spark, source_dir, "labels"), max_loss=0.05, error=0.05)
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeat * F.col("n_words"))
    return quality_rules.judge(counted, levels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~F.col("rule_failed")).alias("kept"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's group of near copies and whether it is the one to keep."""
    return near_duplicate_groups(read(spark, source_dir, "documents"), similarity=0.85)


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes all pages into archives and lists the records read back from them.

    A revisit has no payload of its own; its size is that of the record it refers to.
    """
    path = new_folder(spark, "archives")
    pages = read(spark, source_dir, "pages").select("page_id", "url", "html")
    warc.write_archives(warc.resolve_revisits(pages), path)
    records = store(warc.read_archives(spark, path).select(
        "page_id", "record_type", "refers_to", "payload_digest",
        F.octet_length("payload").cast("long").alias("_bytes")), "archive-records")
    stored = (records.where("record_type = 'response'").groupBy("payload_digest")
              .agg(F.max("_bytes").alias("_original")))
    return records.join(stored, "payload_digest", "left").select(
        "page_id", F.coalesce("_bytes", "_original").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read(spark, source_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def quality_scores(spark: SparkSession, source_dir: str, threshold: float = 0.3) -> DataFrame:
    """Every document's probability of being labelled good.

    A fifth of the documents, by a hash of their ids, is held out of the training.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    labels = read(spark, source_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    return quality_model.score(docs, quality_model.fit(docs, labels)).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))


def language_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's log10 probability by word counts and by the class-based model.

    A tenth of the documents, by a hash of their ids, is held out of the training.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    docs = read(spark, source_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    words = class_lm.learn_classes(docs.where(~held_out))
    tagged = class_lm.tag(docs, words)
    weights = class_lm.class_weights(tagged.where("not held_out"), words)
    return class_lm.score(tagged, words, weights).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and how much of it is there."""
    return find_leaks(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a mix with weighted sources takes."""
    sizes = store(mixing.document_sizes(read(spark, source_dir, "documents")), "mix-sizes")
    targets = store(mixing.source_targets(sizes), "mix-targets")
    mixed = mixing.mix(sizes, {"source": targets.select("source", "target")}).alias("m")
    return mixed.join(targets.alias("t"), F.col("m.source").eqNullSafe(F.col("t.source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"))


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each language's strongest phrases of two or three words."""
    return collocations(read(spark, source_dir, "documents"))


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return rank_documents(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))


def fingerprint_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SimHash and the group of documents with nearly the same one."""
    return simhash_groups(read(spark, source_dir, "documents"))
