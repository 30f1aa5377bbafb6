"""Quality rules with cutoffs that labelled documents vouch for.

Each rule rejects documents that exceed a cutoff in one measure of their text.  A rule is
only as strict as labelled good documents allow: for every stratum (language), one half of
the labels proposes cutoffs, and the other half certifies them if an exact binomial test
shows that together they reject at most a set share of good documents.  Rules are added one
by one in an order set beforehand, which needs no correction; over strata the error is
divided (Bonferroni).  Everything is written with built-in column functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tallystream.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8

#: Measures that a rule can bound, each a ratio of counts.
MEASURES = {
    "symbols": ("n_symbols", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "capitals": ("n_capitals", "word_chars"),
    "word_length": ("word_chars", "n_words"),
}

#: Cutoffs are powers of the square root of two, from 2**-6 to 2**6.
LEVELS = (-12, 12)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """How many of ``words`` lie in windows of eight that occur twice or more in them."""
    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def twice(keys: Column) -> Column:
        """Ordered places of the windows that have an equal."""
        ordered = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("key"), i.alias("at"))))
        equal = lambda s: F.filter(s, lambda e, i: (e["key"] == F.get(s, i + 1)["key"]) | (e["key"] == F.get(s, i - 1)["key"]))
        return F.sort_array(F.transform(_let(ordered, equal), lambda e: e["at"]))

    keys = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    count = _let(keys, lambda k: F.when(F.size(F.array_distinct(k)) < F.size(k), _let(twice(k), covered)).otherwise(0))
    return F.when(F.size(words) > WINDOW, count).otherwise(0).cast("long")


def measured(documents: DataFrame, keep: list[str]) -> DataFrame:
    """Counts over the whole ``text`` of each row, next to the columns in ``keep``.

    Words are runs of characters other than ASCII white space; a null text has none.
    """
    text = F.coalesce("text", F.lit(""))
    split = documents.select(*keep, text.alias("_text"), F.array_remove(F.split(text, SPACE), "").alias("_words"))
    without = lambda pattern: F.char_length(F.regexp_replace("_text", pattern, ""))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), F.size(F.array_distinct(x)).cast("long").alias("distinct")))
    return split.select(
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.char_length("_text") - without(r"[#*$%&|<>]+")).cast("long").alias("n_symbols"),
        (F.char_length("_text") - without(r"\p{Lu}+")).cast("long").alias("n_capitals"),
        counts.alias("_lines"),
        _let(F.col("_words"), repeated_words).alias("n_repeat_words"),
    ).select("*", F.col("_lines.n").alias("n_lines"), (F.col("_lines.n") - F.col("_lines.distinct")).alias("n_dup_lines")).drop("_lines")


def level(name: str) -> Column:
    """The strictest cutoff level that a row exceeds in a measure; null if none."""
    value = F.col(MEASURES[name][0]) / F.greatest(F.col(MEASURES[name][1]), F.lit(1))
    found = F.least(F.ceil(2 * F.log2(value)) - 1, F.lit(LEVELS[1]))
    return F.when((value > 0) & (found >= LEVELS[0]), found)


def at_most(k: Column, n: Column, p: float) -> Column:
    """The exact probability of at most ``k`` successes in ``n`` trials of chance ``p``.

    Where ``k`` reaches the expected number the answer, about a half or more, is given
    as one.
    """
    first = n * math.log1p(-p)
    step = lambda a, j: F.struct((a["log"] + F.log((n - j + 1) * p / (j * (1 - p)))).alias("log"), a["sum"].alias("sum"))
    add = lambda a: F.struct(a["log"].alias("log"), (a["sum"] + F.exp(a["log"])).alias("sum"))
    start = F.struct(first.alias("log"), F.exp(first).alias("sum"))
    total = F.aggregate(F.sequence(F.lit(1).cast("long"), k), start, lambda a, j: _let(step(a, j), add), lambda a: a["sum"])
    return F.when(k >= n * p, 1.0).when(k == 0, F.exp(first)).otherwise(total)


def certified_cutoffs(labelled: DataFrame, false_rejection: float = 0.05, error: float = 0.05) -> DataFrame:
    """Cutoff levels for each stratum and measure, from rows with doc_id and ``good`` labels.

    With probability 1 - ``error``, no stratum loses more than ``false_rejection`` of its
    good documents to all rules together.  One half of the labels proposes a cutoff for each
    measure, the one that rejects most bad documents, ten of which weigh as much as a good
    one.  The other half tests the best rule, then the best two together, and so on; those
    that pass are kept.
    """
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2))
    levels = F.array(*[F.struct(F.lit(m).alias("measure"), level(m).alias("level")) for m in MEASURES])
    counts = (
        labelled.where(half == 0)
        .select("stratum", "good", F.explode(levels).alias("x"))
        .groupBy("stratum", "x.measure", "x.level")
        .agg(F.sum(F.col("good").cast("long")).alias("good"), F.sum((~F.col("good")).cast("long")).alias("bad"))
    )
    whole = Window.partitionBy("stratum", "measure")
    stricter = whole.orderBy(F.desc_nulls_last("level"))
    gain = F.col("hits") - 10 * F.col("k")
    proposed = (
        counts.select("stratum", "measure", "level", F.sum("good").over(whole).alias("n"), F.sum("good").over(stricter).alias("k"), F.sum("bad").over(stricter).alias("hits"))
        .where((gain > 0) & F.col("level").isNotNull() & (F.col("k") * 2 * len(MEASURES) <= F.col("n") * false_rejection))
        .groupBy("stratum", "measure")
        .agg(F.max(F.struct(gain.alias("gain"), F.col("level").alias("cutoff"))).alias("best"))
        .groupBy("stratum")
        .agg(F.sort_array(F.collect_list(F.struct("best.gain", "measure", "best.cutoff")), asc=False).alias("rules"))
    )
    reached = F.create_map(*[x for m in MEASURES for x in (F.lit(m), level(m))])
    broken = F.transform("rules", lambda r: F.coalesce(F.element_at(reached, r["measure"]) >= r["cutoff"], F.lit(False)))
    tested = (
        labelled.where((half == 1) & F.col("good"))
        .join(F.broadcast(proposed), "stratum")  # one row for each stratum
        .select("stratum", "rules", F.array_position(broken, True).alias("first"))
        .groupBy("stratum")
        .agg(F.first("rules").alias("rules"), F.count("*").alias("n"), F.array(*[F.count_if(F.col("first").between(1, i + 1)) for i in range(len(MEASURES))]).alias("lost"))
    )
    strata = proposed.agg(F.greatest(F.count("*"), F.lit(1)).alias("strata"))
    return (
        tested.select("stratum", "n", "lost", F.posexplode("rules").alias("place", "rule"))
        .crossJoin(F.broadcast(strata))  # one row
        .where(at_most(F.get("lost", F.col("place")), F.col("n"), false_rejection) <= error / F.col("strata"))
        .select("stratum", "rule.measure", "rule.cutoff")
    )


def judged(documents: DataFrame, labels: DataFrame, stratum: str = "lang", false_rejection: float = 0.05, error: float = 0.05) -> DataFrame:
    """Counts and a verdict for every row of ``documents`` (doc_id, text, stratum).

    ``labels`` (doc_id, quality) holds 1 for good documents; one labelled both ways counts
    as good, null labels say nothing.  A text fails outright with fewer than 20 words or
    if over 30 % of them lie in repeated windows.  Returns doc_id, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, reasons (names of the
    certified rules that it breaks) and row (``xxhash64`` of doc_id and text).  Repeated
    rows are judged alike; without labels only the outright tests reject.
    """
    rows = documents.select("doc_id", "text", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), F.xxhash64("doc_id", "text").alias("row"))
    counts = stored(measured(rows, ["doc_id", "stratum", "row"]))
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg((F.max("quality") > 0).alias("good"))
    cutoffs = certified_cutoffs(counts.join(known, "doc_id"), false_rejection, error)
    rules = cutoffs.groupBy("stratum").pivot("measure", list(MEASURES)).agg(F.first("cutoff")).select("stratum", *[F.col(m).alias(f"cut_{m}") for m in MEASURES])
    broken = F.array_compact(F.array(*[F.when(level(m) >= F.col(f"cut_{m}"), F.lit(m)) for m in MEASURES]))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        counts.join(rules, "stratum", "left")
        .withColumns({"base_failed": failed, "reasons": broken})
        .withColumn("kept", ~F.col("base_failed") & (F.size("reasons") == 0))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "reasons", "row")
    )


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that the rules keep, with all their columns."""
    rejected = judged(documents, labels).where("NOT kept").select(F.col("row").alias("_row")).distinct()
    return documents.join(rejected, F.xxhash64(documents["doc_id"], documents["text"]) == rejected["_row"], "left_anti")


def corpus_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdicts for the corpus in ``data_dir``, by its own labels."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    return judged(read("documents"), read("labels"))
