"""Quality rules whose cutoffs come with a bound on wrongly rejected documents.

Each rule compares one share of a text (symbols, repeated words, repeated lines,
words in capitals) with a cutoff. All rules tighten together, level by level. Documents
that people labelled as good show, for each language, how many a level would
wrongly reject; an exact binomial test then says whether the true rate can
exceed ``max_loss``. Levels are tried from the loosest on, so that testing many
of them costs nothing, and ``error`` is split over the languages. With
probability ``1 - error``, no language loses more than ``max_loss`` of its good
documents. Languages with too few labels for such a promise are pooled and get it
together; where their labels don't reach even so, the next smaller languages join
them. Without any labels for the pool, its documents get the loosest level of all.

Odd input: null and empty texts have no words and all counts 0. Repeated rows are
judged alike. A document labelled twice counts as good only if all its labels say
so. Columns of the input stay, except those named like a column added here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from plantops.llm.sqltext import WHITE, bind, count_of, words

SYMBOLS = "#*$%&|<>"

# The cutoffs of each share, from the loosest level to the strictest.
CUTOFFS = {
    "symbol_share": (0.50, 0.40, 0.30, 0.20, 0.15, 0.10, 0.08, 0.06),
    "repeat_share": (0.95, 0.90, 0.80, 0.70, 0.60, 0.50, 0.45, 0.40),
    "dup_line_share": (0.90, 0.80, 0.70, 0.60, 0.50, 0.40, 0.35, 0.30),
    "capital_share": (0.90, 0.80, 0.70, 0.60, 0.50, 0.40, 0.35, 0.30),
}
LEVELS = len(CUTOFFS["symbol_share"])


def repeated_words(text_words: Column) -> Column:
    """Words inside three-word windows that the text has twice or more.

    Each window's hash is followed by its place in the same number, so one sort
    brings equal windows together. A place covers three words, or fewer where the
    next marked place comes sooner. The hash has all bits that the place leaves,
    49 in a text of 30,000 words.
    """
    left = lambda value, bits: F.call_function("shiftleft", value, bits)
    right = lambda value, bits: F.call_function("shiftright", value, bits)

    def covered(w: Column, bits: Column) -> Column:
        def window(at: Column) -> Column:
            hashed = F.xxhash64(F.get(w, at), F.get(w, at + 1), F.get(w, at + 2))
            return left(hashed, bits).bitwiseOR(at.cast("long"))

        def marked(s: Column) -> Column:
            same = lambda x, other: right(x, bits) == right(F.get(s, other), bits)
            twice = F.filter(s, lambda x, j: same(x, j + 1) | same(x, j - 1))
            place = left(F.lit(1).cast("long"), bits) - 1
            return F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(place)))

        def total(places: Column) -> Column:
            steps = F.transform(places, lambda at, j: F.least(F.lit(3), F.get(places, j + 1) - at))
            return F.aggregate(steps, F.lit(0).cast("long"), lambda so_far, step: so_far + step)

        windows = F.transform(F.sequence(F.lit(0), F.size(w) - 3), window)
        return bind(F.sort_array(windows), lambda s: bind(marked(s), total))

    return F.when(F.size(text_words) < 4, F.lit(0).cast("long")).otherwise(bind(text_words, lambda w: bind(
        F.ceil(F.log2(F.size(w) + 1.0)).cast("int"), lambda bits: covered(w, bits))))


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts and shares that the rules look at."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WHITE.replace("[", "[^", 1)))
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return (docs
            .withColumn("_words", words(text))
            .withColumn("_lines", lines)
            .withColumns({
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": count_of(text, SYMBOLS).cast("long"),
                "n_capital_words": F.size(F.filter("_words", lambda w: (F.upper(w) == w) & (F.lower(w) != w))).cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": repeated_words(F.col("_words"))})
            .drop("_words", "_lines")
            .withColumns({
                "symbol_share": share("n_symbols", "word_chars"),
                "repeat_share": share("n_repeat_words", "n_words"),
                "dup_line_share": share("n_dup_lines", "n_lines"),
                "capital_share": share("n_capital_words", "n_words")}))


def failing_level() -> Column:
    """The first level at which any rule rejects a document; ``LEVELS`` if none does."""
    def passed(share: str, cutoffs: tuple) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, cutoffs)), lambda cutoff: F.col(share) <= cutoff))

    return F.least(*[passed(share, cutoffs) for share, cutoffs in CUTOFFS.items()])


def binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """P(X <= k) for X binomial(n, rate); 1 from the mean on, where no bound can hold."""
    odds = F.lit(rate / (1 - rate))
    first = n * F.log(F.lit(1 - rate))
    terms = F.aggregate(
        F.sequence(F.lit(0).cast("long"), k), F.struct(first.alias("log"), F.lit(0.0).alias("sum")),
        lambda s, i: F.struct(
            (s["log"] + F.log((n - i) / (i + 1) * odds)).alias("log"), (s["sum"] + F.exp(s["log"])).alias("sum")),
        lambda s: s["sum"])
    return F.when(k >= n * rate, F.lit(1.0)).otherwise(terms)


def safe_levels(counted: DataFrame, labels: DataFrame, max_loss: float, error: float) -> DataFrame:
    """One row with the strictest levels that keep the promise.

    ``levels`` maps each language with enough labels to its own, ``pooled`` is that of all others.
    """
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("_good")).where("_good = 1").select("doc_id")
    fails = [F.count_if(F.col("_fails") <= level).alias(f"k{level}") for level in range(LEVELS)]
    strata = (counted.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), failing_level().alias("_fails"))
              .join(good, "doc_id", "left_semi")
              .groupBy("lang").agg(F.count(F.lit(1)).alias("n"), *fails))
    # These tables have one row for each language.
    every, by_size = Window.partitionBy(), Window.orderBy(F.desc("n"), "lang")
    pooled = F.sum("n").over(every) - F.sum("n").over(by_size.rowsBetween(Window.unboundedPreceding, 0))
    strata = strata.withColumns({"_rank": F.row_number().over(by_size), "_pooled": pooled})
    share = F.lit(error) / (F.col("_rank") + (F.col("_pooled") > 0).cast("int"))
    enough = lambda n: F.pow(F.lit(1 - max_loss), F.col(n)) <= share
    alone = F.when(enough("n") & ((F.col("_pooled") == 0) | enough("_pooled")), F.col("_rank"))
    strata = (strata.withColumn("_alone", F.coalesce(F.max(alone).over(every), F.lit(0)))
              .groupBy(F.when(F.col("_rank") <= F.col("_alone"), F.col("lang")).alias("lang"))
              .agg(F.sum("n").alias("n"), *[F.sum(f"k{level}").alias(f"k{level}") for level in range(LEVELS)])
              .withColumn("_strata", F.count(F.lit(1)).over(every)))
    holds = [binomial_tail(F.col(f"k{level}"), F.col("n"), max_loss) <= F.lit(error) / F.col("_strata")
             for level in range(LEVELS)]
    level = F.when(~holds[0], -1)
    for i in range(1, LEVELS):
        level = level.when(~holds[i], i - 1)
    own = F.col("lang").isNotNull()
    return strata.withColumn("level", level.otherwise(LEVELS - 1)).agg(
        F.map_from_entries(F.collect_list(F.when(own, F.struct("lang", "level")))).alias("levels"),
        F.coalesce(F.max(F.when(~own, F.col("level"))), F.min("level"), F.lit(-1)).alias("pooled"))


def judge(counted: DataFrame, levels: DataFrame) -> DataFrame:
    """``counted`` (of ``text_counts``) with ``rule_failed``: rejected at its language's level."""
    one_row = F.broadcast(levels.select(F.col("levels").alias("_levels"), F.col("pooled").alias("_pooled")))
    level = F.coalesce(F.try_element_at("_levels", F.coalesce("lang", F.lit(""))), "_pooled")
    return (counted.crossJoin(one_row).withColumn("rule_failed", failing_level() <= level)
            .drop("_levels", "_pooled"))


def keep_good(docs: DataFrame, labels: DataFrame, max_loss: float = 0.05, error: float = 0.05) -> DataFrame:
    """The rows of ``docs`` that no risk-controlled rule rejects, with their own columns."""
    counted = text_counts(docs.select("doc_id", "text", "lang"))
    levels = safe_levels(counted, labels, max_loss, error)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    judged = judge(text_counts(docs.select("text", "lang", row)), levels)
    return judged.where(~F.col("rule_failed")).select("_row.*")
