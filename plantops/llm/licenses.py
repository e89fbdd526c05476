"""License notices in texts, found by voting on diagonals.

Every run of ``k`` words of a text is hashed and joined to the places where the
known notices have the same run. Hits of one notice whose place in the text and
in the notice differ by the same number of words lie on one diagonal. A full
diagonal is a verbatim copy. Neighbouring diagonals are merged, since a word put
in or left out moves the rest by one; a merged span counts when it holds enough
of the notice's words within little more than the notice's length.

Short phrases are looked up by two words and must be verbatim. Notices are looked
up by four words, which ordinary prose rarely shares with them. Short notices, where
one changed word breaks most runs of four, are looked up by two. As notices differ
from each other in few words, those that name the license must be there.

Odd input: null and empty texts have no words and no places. Repeated rows each
get the same result. Words are Latin letters, digits and all characters beyond
ASCII; case doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from plantops.llm.sqltext import lower_latin, words

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases that name a license wherever their words stand together.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Usual notices and their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "you may not use this file except in compliance with the license": "apache-2.0",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu"
    " general public license as published by the free software foundation": "gpl",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and"
    " associated documentation files": "mit",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "redistribution and use in source and binary forms with or without modification are permitted provided"
    " that the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
}
# Words that tell one license's notice from another's.
NAMES = ("apache", "gnu", "mit", "nc", "sa", "creative", "mozilla")
PHRASE_RUN, NOTICE_RUN = 2, 4
SHORT_NOTICE = 12  # Notices of fewer words are looked up like phrases.


def _run_hash(text_words: Column, at: Column, length: int) -> Column:
    """The hash of ``length`` words from ``at`` on; null where the text ends before."""
    run = [F.get(text_words, at + i) for i in range(length)]
    return F.when(run[-1].isNotNull(), F.xxhash64(*run, F.lit(length)))


def template_places(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """``run, template, label, exact, template_at, run_words, template_runs`` for every run of every template."""
    listed = [F.struct(F.lit(text).alias("template"), F.lit(label).alias("label"), F.lit(exact).alias("exact"))
              for source, exact in ((phrases, True), (notices, False)) for text, label in source.items()]
    templates = spark.range(1).select(F.inline(F.array(*listed))).withColumn("_words", F.split("template", " "))
    places = templates.select("*", F.posexplode("_words").alias("template_at", "_word"))
    at, short = F.col("template_at"), F.col("exact") | (F.size("_words") < SHORT_NOTICE)
    run = F.when(short, PHRASE_RUN).otherwise(NOTICE_RUN)
    return (places.withColumn("run", F.when(short, _run_hash(F.col("_words"), at, PHRASE_RUN))
                              .otherwise(_run_hash(F.col("_words"), at, NOTICE_RUN)))
            .where(F.col("run").isNotNull())
            .select("run", "template", "label", "exact", "template_at", run.alias("run_words"),
                    (F.size("_words") - run + 1).alias("template_runs")))


def license_spans(docs: DataFrame, key: list[str], phrases: dict[str, str] | None = None,
                  notices: dict[str, str] | None = None, min_cover: float = 0.6, max_shift: int = 3) -> DataFrame:
    """Verified spans: ``key``, ``template, label, exact, places, first_word, last_word, cover``.

    ``places`` counts verbatim copies. ``cover`` is the part of the template's words
    that the span holds. A phrase that stands twice gives one span with two places when
    the copies are neighbours, else two spans.
    """
    phrases, notices = phrases or PHRASES, notices or NOTICES
    text_words = F.col("_words")
    runs = F.array(_run_hash(text_words, F.col("_at"), PHRASE_RUN), _run_hash(text_words, F.col("_at"), NOTICE_RUN))
    hits = (docs.select(*key, words(lower_latin(F.col("text")), SEPARATORS).alias("_words"))
            .select(*key, "_words", F.posexplode("_words").alias("_at", "_word"))
            .select(*key, "_at", F.explode(runs).alias("run"))
            .where(F.col("run").isNotNull())
            # The templates are a parameter of a few hundred words.
            .join(F.broadcast(template_places(docs.sparkSession, phrases, notices)), "run")
            .withColumn("diagonal", F.col("_at") - F.col("template_at")))
    template = [*key, "template", "label", "exact", "run_words", "template_runs"]
    diagonals = hits.groupBy(*template, "diagonal").agg(F.collect_set("template_at").alias("held"))

    along = Window.partitionBy(*template).orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > max_shift
    spans = (diagonals.withColumn("_new", F.coalesce(apart, F.lit(False)).cast("int"))
             .withColumn("_span", F.sum("_new").over(along)))
    full = F.size("held") == F.col("template_runs")
    held = F.array_distinct(F.flatten(F.collect_list("held")))
    template_words, run_words = F.split("template", " "), F.col("run_words")
    held_at = F.array_distinct(F.flatten(F.transform("_held", lambda at: F.sequence(at, at + run_words - 1))))
    names = F.array_intersect(template_words, F.array(*map(F.lit, NAMES)))
    named = F.size(F.array_except(names, F.transform("_held_at", lambda at: F.get(template_words, at)))) == 0
    # A long notice with most of its runs intact is known without its name.
    intact = (run_words == NOTICE_RUN) & (F.size("_held") >= min_cover * F.col("template_runs"))
    return (spans.groupBy(*template, "_span").agg(
                F.count_if(full).alias("places"),
                F.min(F.when(full | ~F.col("exact"), F.col("diagonal"))).alias("first_word"),
                F.max(F.when(full | ~F.col("exact"), F.col("diagonal"))).alias("last_word"),
                held.alias("_held"))
            .withColumn("_held_at", held_at)
            .withColumn("cover", F.size("_held_at") / F.size(template_words))
            .where(F.when(F.col("exact"), F.col("places") > 0)
                   .otherwise((F.col("cover") >= min_cover) & (named | intact)))
            .drop("_span", "_held", "_held_at", "run_words", "template_runs"))
