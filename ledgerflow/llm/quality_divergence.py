"""Quality rules by divergence from how a language usually looks.

A language's most frequent short words are learned from all its documents. For
each document two histograms are taken: of character classes and of these words.
Summed over all documents of a language they are its references. A document is
kept if both its histograms are near to those of one language, by Jensen-Shannon
distance (0 the same, 1 nothing in common). Few words stray from their language
by chance, so short texts may be further from its common words.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored
from ledgerflow.llm.text_columns import SPACE, SPACE_CLASS, words

COMMON_WORDS = 12  # for each language
LONGEST_COMMON_WORD = 5
LEAST_WORDS = 50
MOST_CLASS_DISTANCE = 0.27
MOST_COMMON_DISTANCE = 0.2
# Sampling adds to the squared distance in inverse proportion to the number of words.
# ``MOST_COMMON_DISTANCE`` has room for it from ``STEADY_WORDS`` on; shorter texts get more.
STEADY_WORDS = 300
SAMPLING_NOISE = 3.5
MOST_REPEATED_PERCENT = 50


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _covered_words(hashes: Column) -> Column:
    """How many words lie in a window of three, given by its hash, that occurs again."""

    def starts(placed: Column) -> Column:
        again = F.filter(placed, lambda x, i: (x.h == F.get(placed, i - 1).h) | (x.h == F.get(placed, i + 1).h))
        return F.sort_array(F.transform(again, lambda x: x.i))

    def covered(at: Column) -> Column:
        own = F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(3)), F.lit(3)))
        return F.aggregate(own, F.lit(0), lambda a, b: a + b)

    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return _with(_with(placed, starts), covered)


def common_words(docs: DataFrame) -> dict[str, list[str]]:
    """The ``COMMON_WORDS`` most frequent short words of each ``lang``, in lower case."""
    found = docs.where("lang is not null").select(F.col("lang").cast("string"), F.explode(words(F.col("text"))).alias("word"))
    short = found.where(F.length("word") <= LONGEST_COMMON_WORD).groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    letters = short.where(F.col("word").rlike(r"^\p{L}+$")).groupBy("lang", F.lower("word").alias("word")).agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    out: dict[str, list[str]] = {}
    for r in letters.withColumn("rank", rank).where(F.col("rank") <= COMMON_WORDS).orderBy("lang", "rank").collect():
        out.setdefault(r["lang"], []).append(r["word"])
    return out


def text_measures(docs: DataFrame, common_words: Sequence[str]) -> DataFrame:
    """Counts and histograms of every whole text; a null text counts as empty."""
    spelled = [*common_words, *(w.capitalize() for w in common_words)]
    base = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    # Each step removes one class of characters; what it shortens the text by is their number.
    steps = [
        ("lower", r"\p{Ll}+"), ("space", f"{SPACE_CLASS}+"), ("upper", r"\p{Lu}+"), ("digit", r"\p{Nd}+"),
        ("stop", r"[.,;:!?'\"()-]+"), ("symbol", r"[#*$%&|<>]+"),
    ]
    left, df = "text", base.withColumn("words", words(F.col("text")))
    for name, pattern in steps:
        df = df.withColumn(f"_{name}", F.regexp_replace(left, pattern, ""))
        df = df.withColumn(name, F.length(left) - F.length(f"_{name}"))
        left = f"_{name}"
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    common = F.transform(F.filter("words", lambda w: w.isin(spelled)), F.lower)
    # The last two windows are shorter than three words, so they differ from all others.
    windows = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    df = df.withColumns({"lines": lines, "common": common, "windows": windows})
    repeated = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), _covered_words(F.col("windows"))).otherwise(0)
    counts = _with(
        F.col("common"), lambda own: F.array(*[F.size(own) - F.size(F.array_remove(own, w)) for w in common_words], F.lit(0))
    )
    return df.select(
        "doc_id",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        F.length("text").alias("n_chars"),
        (F.length("text") - F.col("space")).cast("long").alias("word_chars"),
        F.col("symbol").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated.cast("long").alias("n_repeat_words"),
        F.array(*[F.col(name) for name, _ in steps], F.length(left)).alias("classes"),
        counts.alias("common"),
    )


def _distance(histogram: Column, total: Column, reference: Sequence[float]) -> Column:
    """Jensen-Shannon distance of counts, which sum to ``total``, from shares."""
    shares = F.array(*map(F.lit, reference))

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    parts = F.zip_with(F.transform(histogram, lambda n: n / total), shares, lambda p, q: part(p, q) + part(q, p))
    return F.when(total > 0, F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0))))


def _most_common_distance(n_words: Column) -> Column:
    """The limit for common words: wider, without a step, the fewer words a text has."""
    noise = F.greatest(SAMPLING_NOISE / F.greatest(n_words, F.lit(1)) - SAMPLING_NOISE / STEADY_WORDS, F.lit(0.0))
    return F.sqrt(MOST_COMMON_DISTANCE**2 + noise)


def judge_quality(docs: DataFrame) -> DataFrame:
    """Judge every text of ``docs`` (``doc_id``, ``text``, ``lang``; other columns are ignored).

    Returns a row per row with the counts, ``base_failed`` (fewer than
    ``LEAST_WORDS`` words, or too large a part of them in repeated windows of
    three), ``kept`` and the distances behind it, both to the language that fits
    best (null for a text without words). A null or empty text has no words, so
    it fails. Documents without a language are judged but add to no reference;
    if none has one, only the base rules decide.
    """
    by_language = common_words(docs)
    every = sorted({word for own in by_language.values() for word in own})
    measures = stored(text_measures(docs, every), "measures")
    sizes = {"classes": 7, "common": len(every)}
    sums = [F.sum(F.get(name, F.lit(i))).alias(f"{name}_{i}") for name, size in sizes.items() for i in range(size)]
    # One row per language.
    languages = measures.where("lang is not null and n_words > 0").groupBy("lang").agg(
        F.sum("n_chars").alias("n_chars"), F.sum("n_words").alias("n_words"), *sums
    )
    fits = []
    for r in languages.collect():
        own = [every.index(word) for word in by_language.get(r["lang"], [])]
        counts = [r[f"common_{i}"] for i in own]
        classes = _distance(F.col("classes"), F.col("n_chars"), [r[f"classes_{i}"] / r["n_chars"] for i in range(7)])
        known = F.array(*[F.get("common", F.lit(i)) for i in own]) if own else F.array().cast("array<int>")
        # The last share is that of all other words.
        histogram = _with(known, lambda k: F.array_append(k, F.col("n_words").cast("int") - F.aggregate(k, F.lit(0), lambda a, b: a + b)))
        shares = [n / r["n_words"] for n in [*counts, r["n_words"] - sum(counts)]]
        common = _distance(histogram, F.col("n_words"), shares)
        misfit = F.greatest(classes / MOST_CLASS_DISTANCE, common / _most_common_distance(F.col("n_words")))
        fits.append(F.struct(misfit.alias("misfit"), classes.alias("classes"), common.alias("common")))
    # The language that fits best decides, with both of its distances.
    best = F.array_min(F.array(*fits)) if fits else F.lit(None).cast("struct<misfit:double,classes:double,common:double>")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    judged = measures.withColumn("best", best).withColumns(
        {"class_distance": F.col("best.classes"), "common_distance": F.col("best.common"), "base_failed": failed}
    )
    return judged.withColumn("kept", ~F.col("base_failed") & (F.coalesce("best.misfit", F.lit(0.0)) <= 1)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "class_distance", "common_distance",
    )
