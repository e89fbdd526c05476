"""From raw documents to shards of a training corpus.

``run`` applies the stages in order. Each stage's rows are written before the next
one reads them, so a stage that fails can be repeated on its own input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantops.llm import decontaminate, mixing, near_duplicates, quality_rules, sharding
from plantops.llm.queries import read
from plantops.llm.scratch import store

SHARDS = 24


def good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject, at cutoffs that spare good ones."""
    return quality_rules.keep_good(docs, read(spark, source_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of exact or near copies."""
    return near_duplicates.drop_near_duplicates(docs, similarity=0.8)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item, verbatim or edited."""
    return decontaminate.drop_leaked(docs, read(spark, source_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Takes each document as often as its source's share of the mix asks for."""
    return mixing.take_mix(docs)


def sharded(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Adds each document's shard and slot; shards have nearly equal bytes."""
    return sharding.assign_shards(sharding.with_sizes(docs, overhead=8), SHARDS)


STAGES = [
    ("quality rules", good_quality),
    ("near-duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_items),
    ("source mix", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``source_dir``."""
    docs = read(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
