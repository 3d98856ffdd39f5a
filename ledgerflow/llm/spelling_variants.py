"""Groups the misspelled forms of words in a corpus with the form they come from.

Two words are near if one inserted, deleted or replaced character turns one
into the other. Such words begin or end alike, so the vocabulary is cut into
sorted lists of words with a beginning or an end in common. Each list is scanned
once. The rows of the edit matrix belong to the prefixes in the list, so
neighbours share them up to their common prefix, and a word that is more than
one edit away from a prefix is skipped for all words that begin with it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored

LEAST_LENGTH = 7
LEAST_COUNT = 2
# How many times as common as a word its form has to be.
TIMES_AS_COMMON = 10

LETTER = "[A-Za-zÀ-ÿ]"
# So few words are compared with another faster than a row of the edit matrix is looked up for them.
_FEW = 12


def _lowered(text: str) -> str:
    """The text with only A-Z in lower case."""
    return text.encode().lower().decode()


def count_words(texts: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``(word, n)``: the runs of letters in the whole ``text`` column, A-Z in lower case, and how often they occur."""

    long_run = re.compile(f"{LETTER}{{{least_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for text in batch["text"]:
                counts.update(long_run.findall(_lowered(text.as_py() or "")))
            found = [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(found, names=["word", "n"])

    counted = texts.select("text").mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _next_rows() -> np.ndarray:
    """The row of the edit matrix that follows each row and comparison of letters.

    A row belongs to a prefix and a word. It holds the distances of the prefix
    from the word's beginnings that are one letter shorter, as long, and one
    letter longer, each 0, 1 or, for more, 2. As a number in base 3 it is one of
    27. A comparison has a bit for each of the three letters up to which the next
    beginnings reach, set if it differs from the next letter of the prefix.
    """
    table = np.full((27, 8), 26, np.uint8)
    for row, differs in np.ndindex(table.shape):
        shorter, equal, longer = row // 9, row // 3 % 3, row % 3
        now = min(shorter + (differs & 1), equal + 1, 2)
        as_long = min(equal + (differs >> 1 & 1), longer + 1, now + 1, 2)
        table[row, differs] = 9 * now + 3 * as_long + min(longer + (differs >> 2), as_long + 1, 2)
    return table


_NEXT_ROW = _next_rows()
_FIRST_ROW, _ALL_FAR = 2 * 9 + 0 * 3 + 1, 26


def _one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into the different word ``b``."""
    if len(a) > len(b):
        a, b = b, a
    at = 0
    while at < len(a) and a[at] == b[at]:
        at += 1
    return a[at:] == b[at + 1 :] or (len(a) == len(b) and a[at + 1 :] == b[at + 1 :])


def near_pairs(words: Sequence[str]) -> Iterator[tuple[int, int]]:
    """Positions ``(i, j)``, ``i < j``, of words one edit apart in a sorted list without repeats.

    For each prefix in the list the words still within one edit of it are held
    with their rows of the edit matrix. Prefixes of a single word need no rows
    once few words are left to compare it with.
    """
    # One column in front stands for the empty beginning, and those behind for letters beyond a word.
    letters = np.array([f" {word}" for word in words], f"U{max(map(len, words)) + 3}").view(np.uint32).reshape(len(words), -1).T.copy()
    shared = [0, *(len(commonprefix(pair)) for pair in zip(words, words[1:], strict=False)), 0]

    @cache
    def differs(letter: str, depth: int) -> np.ndarray:
        """The comparison of ``letter`` with each word's letters up to which the beginnings at ``depth`` reach."""
        first, second, third = letters[depth : depth + 3] != ord(letter)
        return first + 2 * second + 4 * third

    held = [(np.arange(len(words)), np.full(len(words), _FIRST_ROW, np.uint8))]
    for j, word in enumerate(words):
        del held[shared[j] + 1 :]
        branches = max(shared[j], shared[j + 1])
        while (depth := len(held) - 1) < len(word) and (depth < branches or len(held[-1][0]) > _FEW):
            near, rows = held[-1]
            rows = _NEXT_ROW[rows, differs(word[depth], depth)[near]]
            left = np.flatnonzero(rows != _ALL_FAR)
            held.append((near[left], rows[left]))
        for i in held[-1][0].tolist():
            if i < j and _one_edit(words[i], word):
                yield i, j


def near_words(counted: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """``(word, near, near_n)``: each word with each of its near words, from ``(word, n)`` without repeats.

    Of words with ``least_length`` letters or more, two near ones share the
    first half of that many letters or, if their difference lies there, as many
    at their ends as the other half has. So each word enters two lists, one of
    them spelled backwards.
    """
    half = least_length // 2
    sides = F.array(
        F.struct(F.lit(False).alias("backward"), F.substring("word", 1, half).alias("half"), F.col("word").alias("spelled")),
        F.struct(F.lit(True).alias("backward"), F.right("word", F.lit(least_length - half)).alias("half"), F.reverse("word").alias("spelled")),
    )
    listed = counted.select("n", F.explode(sides).alias("side")).select("side.*", "n")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (backward, _), group in groupby(rows, lambda row: (row["backward"], row["half"])):
            members, found = [(row["spelled"], row["n"]) for row in group], []
            for i, j in near_pairs([w for w, _ in members]):
                (a, n), (b, m) = members[i], members[j]
                if backward:
                    a, b = a[::-1], b[::-1]
                    if a[:half] == b[:half]:  # found in their other list too
                        continue
                found += [(a, b, m), (b, a, n)]
            if found:
                word, near, near_n = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word, pa.string()), pa.array(near, pa.string()), pa.array(near_n, pa.int64())],
                    names=["word", "near", "near_n"],
                )

    sorted_lists = listed.repartition("backward", "half").sortWithinPartitions("backward", "half", "spelled")
    return sorted_lists.mapInArrow(scan, "word string, near string, near_n bigint")


def _with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root``, where following ``form`` from ``word`` ends; each round doubles the steps taken."""
    now = stored(forms.withColumn("root", F.coalesce("form", "word")), "forms")
    links = now.where("form is not null").select("word", "root")
    while True:
        after = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(links.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        links = moved.select("word", "root")
        if moved.where("next is not null").isEmpty():
            return now.drop("root").join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))


def group_spellings(
    texts: DataFrame,
    least_length: int = LEAST_LENGTH,
    least_count: int = LEAST_COUNT,
    times_as_common: int = TIMES_AS_COMMON,
) -> DataFrame:
    """Find the form that each word of ``texts`` (``text``; other columns are ignored) is a misspelling of.

    ``times_as_common`` is more than 1. Returns a row per word: ``word``, ``n`` (occurrences), ``n_near`` (near
    words), ``form``, its most common near word (of equal ones the smallest) if
    that is ``times_as_common`` times as common, its count ``form_n``, and
    ``root``, the last of the chain of forms. Counts rise along a chain, so it
    ends. ``form`` and ``form_n`` are null for a word without a form, which is
    its own root. Null and empty texts hold no words; repeated rows count again.
    """
    counted = stored(count_words(texts, least_length, least_count), "words")
    best = near_words(counted, least_length).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    is_form = -F.col("best.less") >= times_as_common * F.col("n")
    forms = counted.join(best, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n"),
    )
    return _with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")
