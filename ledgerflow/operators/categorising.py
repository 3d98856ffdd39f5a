"""Suggests categories for rows that nobody has categorised, learned from those that people have.

A naive Bayes model counts how often each word stands in rows of each category,
so it learns from all ledgers in one pass and needs no more memory than a number
for each pair of a category and one of ``FEATURES`` hashed words.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.schemas import CARD_KEY
from ledgerflow.sources.tables import Ledgers

FEATURES = 1 << 16
# So many debits with one description, all in one category, settle the matter.
SETTLED_BY = 20
FOLDS = 5
KEY = ("ledger", "id", *CARD_KEY)


def categorisable_rows(ledgers: Ledgers) -> DataFrame:
    """All rows of the three ledgers: their key, description, words, and category if it exists."""
    no_id, no_card = F.lit(None).cast("long").alias("id"), [F.lit(None).cast("string").alias(CARD_KEY[0]), F.lit(None).cast("long").alias(CARD_KEY[1])]
    own = ["tx_amount", "remarks", "tx_category"]
    rows = (
        ledgers.debits.select(F.lit("debit").alias("ledger"), "id", *no_card, "description", *own)
        .unionByName(ledgers.manual.select(F.lit("manual").alias("ledger"), "id", *no_card, "description", *own))
        .unionByName(ledgers.cards.select(F.lit("card").alias("ledger"), no_id, *CARD_KEY, F.concat_ws(" ", "descriptions").alias("description"), *own))
    )
    text = F.lower(F.concat_ws(" ", "description", "remarks"))
    words = F.filter(F.split(text, r"[^\p{L}]+"), lambda w: F.length(w) > 1)
    # Whether money came in or went out tells much, also where there is no text.
    direction = F.when(F.col("tx_amount") > 0, F.lit("+")).otherwise(F.lit("-"))
    known = ledgers.categories.select(F.col("id").alias("tx_category"), F.lit(True).alias("_known"))
    return rows.join(known, "tx_category", "left").select(
        *KEY, "description", F.array_append(words, direction).alias("words"), F.when(F.col("_known"), F.col("tx_category")).alias("category_id")
    )


def _features(rows: DataFrame) -> DataFrame:
    return HashingTF(numFeatures=FEATURES, inputCol="words", outputCol="features", binary=True).transform(rows)


def _labels(categorised: DataFrame) -> DataFrame:
    """``category_id`` and ``label``, its number from 0, the commonest first; as many rows as categories."""
    counts = categorised.groupBy("category_id").agg(F.count(F.lit(1)).alias("n"))
    number = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.desc("n"), "category_id")) - 1
    return counts.select("category_id", number.cast("double").alias("label"))


def fit(categorised: DataFrame, labels: DataFrame) -> NaiveBayesModel:
    return NaiveBayes(featuresCol="features", labelCol="label").fit(_features(categorised.join(labels, "category_id")))


def suggest(rows: DataFrame, model: NaiveBayesModel, labels: DataFrame) -> DataFrame:
    """``rows`` with the likeliest category as ``suggested`` and its probability as ``confidence``."""
    scored = model.transform(_features(rows)).withColumn("confidence", F.array_max(vector_to_array("probability")))
    names = labels.select(F.col("category_id").alias("suggested"), F.col("label").alias("prediction"))
    return scored.join(names, "prediction").select(*rows.columns, "suggested", "confidence")


def held_back_accuracy(categorised: DataFrame) -> DataFrame:
    """One row: the share of right suggestions on a fifth of the rows held back from learning, and that of the commonest category."""
    fold = F.pmod(F.xxhash64(*KEY), F.lit(FOLDS))
    learned = categorised.where(fold != 0)
    labels = _labels(learned)
    if labels.isEmpty():
        return categorised.sparkSession.createDataFrame([], "suggested double, commonest double, held_back bigint")
    commonest = labels.where("label = 0").select(F.col("category_id").alias("commonest"))
    tested = suggest(categorised.where(fold == 0), fit(learned, labels), labels).crossJoin(F.broadcast(commonest))  # one row
    return tested.agg(
        F.avg((F.col("suggested") == F.col("category_id")).cast("double")).alias("suggested"),
        F.avg((F.col("commonest") == F.col("category_id")).cast("double")).alias("commonest"),
        F.count(F.lit(1)).alias("held_back"),
    )


def predict_categories(rows: DataFrame) -> DataFrame:
    """A category for each row of :func:`categorisable_rows` that has none: its key, ``category_id`` and ``confidence``.

    Rows without text get the category that is commonest for money going their
    way. Without any categorised row there are no suggestions.
    """
    categorised = rows.where("category_id is not null")
    labels = _labels(categorised)
    open_rows = rows.where("category_id is null").drop("category_id")
    if labels.isEmpty():
        return open_rows.where("false").select(*KEY, F.lit(0).cast("long").alias("category_id"), F.lit(0.0).alias("confidence"))
    settled = (
        categorised.where("ledger = 'debit' and description is not null").groupBy("description")
        .agg(F.count(F.lit(1)).alias("n"), F.min("category_id").alias("settled"), F.max("category_id").alias("_other"))
        .where((F.col("n") >= SETTLED_BY) & (F.col("settled") == F.col("_other"))).select(F.lit("debit").alias("ledger"), "description", "settled")
    )
    return suggest(open_rows, fit(categorised, labels), labels).join(settled, ["ledger", "description"], "left").select(
        *KEY, F.coalesce("settled", "suggested").alias("category_id"),
        F.when(F.col("settled").isNotNull(), 1.0).otherwise(F.col("confidence")).alias("confidence"),
    )
