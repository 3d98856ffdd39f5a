"""Shows how corpus filters overlap, for every order in which they could run.

Which filters a document fails decides all that can happen to it, so documents
are counted once per part and combination of failures. With five filters the
counts of a part are a tensor of shape 2x2x2x2x2, one axis for each filter. What
a step of an order removes is a contraction of that tensor: earlier filters'
axes are taken at *pass*, the step's own at *fail*, and later ones are summed.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from hashlib import blake2b
from itertools import permutations
from string import ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored

LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
SYMBOLS = b"#$%&*|"

MEASURES = ("documents", "good", "toxic")
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
RESULT_SCHEMA = "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in COUNTS)

_PASS, _FAIL, _ALL = (1, 0), (0, 1), (1, 1)


def text_failures(text: str) -> int:
    """The filters that a text fails on its own: too short (A, 1), repeats its words (B, 2), shouts (C, 4), holds symbols (D, 8)."""
    raw = text.encode()
    words = raw.split()  # at ASCII white space, as these are bytes
    capitals = len(raw) - len(raw.translate(None, ascii_uppercase.encode()))
    return (
        (len(words) < LEAST_WORDS)
        | (100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words)) << 1
        | (100 * capitals > MOST_CAPITALS_PERCENT * len(text)) << 2
        | (len(raw.translate(None, SYMBOLS)) < len(raw)) << 3
    )


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, fails, documents, good, toxic)`` for each combination of failures that occurs.

    ``fails`` adds to the bits of ``text_failures`` one for filter E (16), which
    a text fails that equals the text of a smaller ``doc_id``. Texts are compared
    by 128-bit hashes.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() or "" for text in batch["text"]]
            digests = pa.array([blake2b(text.encode(), digest_size=16).digest() for text in texts], pa.binary())
            fails = pa.array(map(text_failures, texts), pa.int32())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["part"], digests, fails], names=["doc_id", "part", "digest", "fails"])

    own = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc_id"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
        "text",
    )
    rows = stored(own.mapInArrow(judge, "doc_id bigint, part string, digest binary, fails int"), "failures")
    # The first row of each text is found by its own id, so many copies of one text are no hot key of this join.
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.expr("int(quality = 1)")).alias("good"), F.max(F.expr("int(toxic = 1)")).alias("toxic")
    )
    return (
        rows.join(firsts, ["doc_id", "digest"], "left")
        .join(known, "doc_id", "left")
        .groupBy("part", (F.col("fails") + F.when(F.col("first"), 0).otherwise(16)).alias("fails"))
        .agg(
            F.count(F.lit(1)).alias("documents"),
            *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")],
        )
    )


def audit_orders(counts: Mapping[str, np.ndarray]) -> pd.DataFrame:
    """Every step of every order, from one tensor a measure (axis i: filter i, index 1: failed)."""
    tensor = np.stack([counts[m] for m in MEASURES])
    n = tensor.ndim - 1
    names = [chr(ord("A") + i) for i in range(n)]
    axes = "".join(names).lower()
    contraction = f"m{axes}," + ",".join(f"z{a}" for a in axes) + "->mz"

    def contract(choices: list[list[tuple[int, int]]]) -> np.ndarray:
        """For each measure and row of ``choices``, the sum over the chosen part of every axis."""
        chosen = np.array(choices, np.int64)
        return np.einsum(contraction, tensor, *chosen.transpose(1, 0, 2), optimize=True)

    steps = [(order, at) for order in permutations(range(n)) for at in range(n)]

    def choices(earlier: tuple[int, int], own: tuple[int, int], later: tuple[int, int]) -> list[list[tuple[int, int]]]:
        chosen = []
        for order, at in steps:
            row = [later] * n
            for i in order[:at]:
                row[i] = earlier
            row[order[at]] = own
            chosen.append(row)
        return chosen

    removed, good, toxic = contract(choices(_PASS, _FAIL, _ALL))
    failing = contract(choices(_ALL, _FAIL, _ALL))[0]
    own = np.array([order[at] for order, at in steps])
    over_all_orders = np.array([removed[own == i].sum() for i in range(n)])
    return pd.DataFrame(
        {
            "filter_order": ["".join(names[i] for i in order) for order, _ in steps],
            "step": [at + 1 for _, at in steps],
            "kept": contract(choices(_PASS, _PASS, _ALL))[0],
            "removed": removed,
            "redundant": failing - removed,
            "unique_fails": contract(choices(_PASS, _FAIL, _PASS))[0],
            "good_lost": good,
            "toxic_lost": toxic,
            "shapley": over_all_orders[own],
        }
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit the five filters on ``docs`` (``doc_id``, ``text``, ``lang``) with ``labels`` (``doc_id``, ``quality``, ``toxic``).

    Returns for each part (a ``lang``; null is the empty string), order of the
    filters and step: documents ``kept`` so far and ``removed`` here,
    ``redundant`` ones that fail this filter but went earlier, those that fail
    only this filter, good and toxic documents removed here, and ``shapley``,
    what the filter removes summed over all orders.

    A null text counts as empty, a null ``doc_id`` as larger than all others.
    Rows that repeat a ``doc_id`` count each, and are no copies of one another.
    A document with several labels is good or toxic if one of them says so. An
    empty table has no parts and gives no rows.
    """

    def audit(cells: pd.DataFrame) -> pd.DataFrame:
        tensors = {}
        for measure in MEASURES:
            flat = np.zeros(32, np.int64)
            flat[cells["fails"]] = cells[measure]
            tensors[measure] = flat.reshape([2] * 5).transpose()  # bit 0 is the last axis of the reshaped array
        found = audit_orders(tensors)
        found.insert(0, "part", cells["part"].iloc[0])
        return found

    # A part has at most 32 combinations, however many documents it holds.
    return failure_counts(docs, labels).groupBy("part").applyInPandas(audit, RESULT_SCHEMA)
