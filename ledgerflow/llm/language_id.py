"""Language identification by rank-order profiles.

A profile lists a language's most frequent letter n-grams (one to three
letters, words padded with ``_``), most frequent first. A document is compared
by its own list: each of its n-grams counts the places between its rank there
and in the profile, or the full profile length if the profile lacks it. The
language with the smallest sum wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.folds import held_out

UNKNOWN = "und"
LEAST_KNOWN_SHARE = 0.1
_DOCS_AT_ONCE = 500
RESULT_SCHEMA = "doc_id bigint, held_out boolean, lang_pred string, score double"
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_PAD = np.uint32(ord("_"))


@dataclass(frozen=True)
class Profiles:
    """The languages, and for each n-gram code (sorted) its rank in every language."""

    languages: list[str]
    codes: np.ndarray
    ranks: np.ndarray
    length: int


def ngram_codes(text: str) -> np.ndarray:
    """Codes of all letter n-grams of a text: its code points, 21 bits each.

    N-grams that span two words, and the padding alone, are left out.
    """
    letters = np.frombuffer(f"_{_NOT_LETTERS.sub('_', text.lower())}_".encode("utf-32-le"), np.uint32)
    first = letters.astype(np.int64)
    pad = letters == _PAD
    two = first[:-1] | first[1:] << 21
    three = two[:-1] | first[2:] << 42
    return np.concatenate([first[~pad], two[~(pad[:-1] & pad[1:])], three[~pad[1:-1]]])


def _ranked(codes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent codes, ties by smaller code, and their counts."""
    values, counts = np.unique(codes, return_counts=True)
    order = np.argsort(-counts, kind="stable")[:length]
    return values[order], counts[order]


def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each n-gram occurs in texts of each ``lang``; an n-gram may come in several rows.

    The n-grams of a text take many times its memory, so few texts are counted at once.
    """
    for batch in (b.slice(at, _DOCS_AT_ONCE) for b in batches for at in range(0, b.num_rows, _DOCS_AT_ONCE)):
        texts: dict[str, list[str]] = {}
        for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
            texts.setdefault(lang, []).append(text)
        for lang, own in texts.items():
            codes, counts = np.unique(ngram_codes("_".join(own)), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(counts)], names=["lang", "code", "n"]
            )


def learn_profiles(docs: DataFrame, length: int = 400, docs_per_language: int = 3000) -> Profiles:
    """Learn from ``docs`` (``doc_id``, ``text``, ``lang``), rows without text or lang aside.

    About ``docs_per_language`` documents of each language are used, chosen by
    a hash of their id; a language with fewer is used whole.
    """
    labelled = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return Profiles([], np.zeros(0, np.int64), np.zeros((0, 0)), length)
    keep = F.lit(False)
    for lang, size in sizes.items():
        share = min(1.0, docs_per_language / size)
        keep = keep | ((F.col("lang") == lang) & (F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)))

    counted = labelled.where(keep).mapInArrow(count_ngrams, "lang string, code bigint, n bigint").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    # One language's distinct n-grams come from the bounded choice above.
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    rows = counted.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= length).collect()
    languages = sorted(sizes)
    codes = np.unique(np.array([r["code"] for r in rows], np.int64))
    ranks = np.full((len(codes), len(languages)), length, np.float64)
    for r in rows:
        ranks[np.searchsorted(codes, r["code"]), languages.index(r["lang"])] = r["rank"] - 1
    return Profiles(languages, codes, ranks, length)


def predict(text: str | None, profiles: Profiles) -> tuple[str, float]:
    """The nearest language and how clearly it wins: 0 a tie, 1 no distance at all.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if no language was learned.
    """
    return _compared(text, profiles)[:2]


def _compared(text: str | None, profiles: Profiles) -> tuple[str, float, float]:
    """As ``predict``, and the share of the text's n-grams that any profile holds."""
    if not text or not profiles.languages or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0, 0.0
    grams, counts = _ranked(ngram_codes(text), profiles.length)
    at = np.minimum(np.searchsorted(profiles.codes, grams), len(profiles.codes) - 1)
    known = profiles.codes[at] == grams
    ranks = np.where(known[:, None], profiles.ranks[at], profiles.length)
    distances = np.abs(ranks - np.arange(len(grams))[:, None])
    distances[~known] = profiles.length
    total = distances.sum(axis=0)
    best = int(total.argmin())
    others = np.delete(total, best)
    second = others.min() if len(others) else len(grams) * profiles.length
    score = float((second - total[best]) / second) if second else 0.0
    return profiles.languages[best], score, float(counts[known].sum() / counts.sum())


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Predict the language of every document's whole text.

    Returns one row for each row of ``docs`` (``doc_id``, ``text``; other
    columns are ignored): ``doc_id``, ``held_out`` (the document belongs to
    the fold that models do not learn from), ``lang_pred``, ``score``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [predict(text.as_py(), shared.value) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    batch["held_out"],
                    pa.array([lang for lang, _ in found], pa.string()),
                    pa.array([score for _, score in found], pa.float64()),
                ],
                names=["doc_id", "held_out", "lang_pred", "score"],
            )

    own = docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), F.col("text"))
    return own.mapInArrow(identify, RESULT_SCHEMA)


def keep_recognised(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``docs`` without the documents in no learned language; a missing ``lang`` is filled in.

    Those are the texts whose language is ``und``, and those whose n-grams are
    nearly all missing from every profile, such as texts in another script.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def recognised(text: str | None) -> str:
        lang, _, known_share = _compared(text, shared.value)
        return lang if known_share >= LEAST_KNOWN_SHARE else UNKNOWN

    @F.arrow_udf("string")
    def language(texts: pa.Array) -> pa.Array:
        return pa.array([recognised(text.as_py()) for text in texts], pa.string())

    # Places instead of names, as the other columns may be called anything.
    place = {name: f"c{i}" for i, name in enumerate(docs.columns)}
    # Spark would copy a deterministic function into the filter and read every text twice.
    found = docs.toDF(*place.values()).withColumn("found", language.asNondeterministic()(place["text"])).where(F.col("found") != UNKNOWN)
    return found.withColumn(place["lang"], F.coalesce(place["lang"], "found")).drop("found").toDF(*docs.columns)
