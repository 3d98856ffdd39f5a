"""Text quality by a vote of the nearest labelled documents.

A document's terms are its character trigrams, hashed, and how often a word or
a line repeats the one before. Latent semantic analysis turns them into short
vectors. The labelled vectors, a bounded number, go to every task, which takes
the cosine of each of its documents with all of them, block by block, and lets
the nearest vote with the similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.folds import held_out

BUCKETS = 4096
TERMS = BUCKETS + 2
RESULT_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"
_BLOCK = 512


@dataclass(frozen=True)
class Neighbours:
    """``projection`` takes weighted terms to latent space, where ``vectors`` have ``labels``."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def terms(text: str | None) -> np.ndarray:
    """The share of each term, square-rooted so that frequent terms don't drown the others."""
    out = np.zeros(TERMS, np.float32)
    if not text:
        return out
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    if len(codes) > 2:
        mixed = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1]) * np.uint32(0x85EBCA6B) + codes[2:]
        counts = np.bincount(mixed * np.uint32(0xC2B2AE35) >> np.uint32(20), minlength=BUCKETS)
        out[:BUCKETS] = np.sqrt(counts / (len(codes) - 2))
    for at, parts in ((BUCKETS, text.split()), (BUCKETS + 1, text.split("\n"))):
        out[at] = np.sqrt(sum(map(str.__eq__, parts, parts[1:])) / len(parts)) if parts else 0
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit_neighbours(
    docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = 3000, dimensions: int = 48
) -> Neighbours:
    """Learn from the texts of ``docs`` that ``labels`` (``doc_id``, ``label``) marks 0 or 1.

    At most ``most`` labelled documents are used, chosen by a hash of their id;
    rows with a null id, label or text are passed over.
    """
    marked = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    # At most ``most`` rows, so small enough to broadcast.
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id", label).limit(most).select("doc_id", F.col(label).alias("_label"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [terms(text.as_py()).astype(np.float16).tobytes() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["_label"], pa.array(found, pa.binary())], names=["label", "terms"])

    rows = (
        docs.where("text is not null")
        .select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select(F.col("_label").cast("int"), "text")
        .mapInArrow(extract, "label int, terms binary")
        .collect()
    )
    if not rows:
        return Neighbours(np.zeros(TERMS), np.zeros((TERMS, 1)), np.zeros((1, 1)), np.ones(1))
    seen = np.frombuffer(b"".join(r["terms"] for r in rows), np.float16).reshape(-1, TERMS).astype(np.float32)
    weights = np.log1p(len(seen) / (1 + (seen > 0).sum(axis=0))).astype(np.float32)
    weighted = _unit(seen * weights)
    # The leading right singular vectors, by repeated multiplication from a fixed start.
    basis = np.random.default_rng(0).standard_normal((TERMS, min(dimensions, len(seen)))).astype(np.float32)
    for _ in range(6):
        basis, _ = np.linalg.qr(weighted.T @ (weighted @ basis))
    labels_seen = np.array([r["label"] for r in rows], np.float32)
    return Neighbours(weights, basis.astype(np.float32), _unit(weighted @ basis), labels_seen)


def vote(texts: list[str | None], model: Neighbours, neighbours: int = 15) -> np.ndarray:
    """For each text the share of its nearest labelled documents' similarity that is for label 1."""
    vectors = _unit((np.array([terms(t) for t in texts]) * model.weights) @ model.projection)
    cosines = vectors @ model.vectors.T
    k = min(neighbours, cosines.shape[1])
    near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
    weight = np.clip(np.take_along_axis(cosines, near, axis=1), 0, None).astype(np.float64)
    total = weight.sum(axis=1)
    prior = float(model.labels.mean())  # for texts without terms, which are near to nothing
    return np.where(total > 0, (weight * model.labels[near]).sum(axis=1) / np.maximum(total, 1e-12), prior)


def score_quality(docs: DataFrame, model: Neighbours, threshold: float = 0.3) -> DataFrame:
    """Score every whole text of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    ``score`` from 0 to 1 grows with the likelihood of label 1; ``predicted``
    is 1 from ``threshold`` on. Null and empty texts get the share of label 1
    among the labelled documents.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK):
                block = batch.slice(at, _BLOCK)
                scores = np.clip(vote(block["text"].to_pylist(), shared.value), 0, 1)
                yield pa.RecordBatch.from_arrays(
                    [block["doc_id"], block["held_out"], pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                    names=["doc_id", "held_out", "score", "predicted"],
                )

    return docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), "text").mapInArrow(score, RESULT_SCHEMA)
