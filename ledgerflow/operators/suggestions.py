"""Proposals that people confirm instead of searching for the rows themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import contains_ignore_case
from ledgerflow.operators.linking import CARD_REPAYMENT_PATTERN


def suggest_repayment_links(cards: DataFrame, debits: DataFrame, pattern: str = CARD_REPAYMENT_PATTERN) -> DataFrame:
    """The bank debit that probably paid each unlinked card repayment.

    A debit is a candidate for a card row if no card row links to it, it looks
    like a card repayment, the two amounts cancel, and the card row is dated on
    its day or up to one calendar month before. Returns the key of every card
    row with candidates, their number, and ``debit_id`` where neither side has
    another choice.

    Rows are counted per amount and day before they are joined, so very common
    amounts don't make pairs of all their rows.
    """
    linked = cards.select(F.col("direct_debit_link").alias("id")).where("id is not null")
    paying = (
        debits.where(contains_ignore_case(F.col("description"), pattern) & F.col("tx_amount").isNotNull() & F.col("tx_date").isNotNull())
        .join(linked, "id", "left_anti")
        .groupBy((-F.col("tx_amount")).alias("tx_amount"), F.col("tx_date").alias("paid_on"))
        .agg(F.count(F.lit(1)).alias("debits"), F.min("id").alias("debit_id"))
    )
    waiting = cards.where("direct_debit_link is null and tx_amount is not null and tx_date is not null")
    days = waiting.groupBy("tx_amount", "tx_date").agg(F.count(F.lit(1)).alias("card_rows"))
    reached = F.sequence(F.add_months("paid_on", -1), F.col("paid_on"))
    met = paying.withColumn("tx_date", F.explode(reached)).join(days, ["tx_amount", "tx_date"])
    rivals = met.groupBy("tx_amount", "paid_on").agg(F.sum("card_rows").alias("rivals"))
    choices = (
        met.join(rivals, ["tx_amount", "paid_on"])
        .groupBy("tx_amount", "tx_date")
        .agg(
            F.sum("debits").alias("candidates"),
            # Of a single candidate these are its own values.
            F.min("debit_id").alias("debit_id"),
            F.max("rivals").alias("rivals"),
        )
    )
    return waiting.join(choices, ["tx_amount", "tx_date"]).select(
        "statement_file_name",
        "statement_id_in_file",
        "candidates",
        F.when((F.col("candidates") == 1) & (F.col("rivals") == 1), F.col("debit_id")).alias("debit_id"),
    )


def match_refunds(cards: DataFrame) -> DataFrame:
    """The purchase behind each card refund: the latest earlier one at the same payee that is large enough.

    Repayments (rows linked to a debit) play no part. The payee is the first
    description, whatever its case and surrounding spaces. Of several purchases
    on the last possible day, the one with the highest key counts. Returns both
    keys and the purchase's ``tx_category`` for each refund that has a purchase.

    Each refund meets only the purchases of its card and payee, and keeps the
    best one while they are read, so no group is gathered.
    """
    payee = F.lower(F.trim(F.get("descriptions", F.lit(0))))
    rows = cards.where("direct_debit_link is null").select(
        "statement_file_name", "statement_id_in_file", "card_number", payee.alias("payee"), "tx_date", "tx_amount", "tx_category"
    )
    rows = rows.where("card_number is not null and payee <> '' and tx_date is not null")
    refunds = rows.where("tx_amount > 0").drop("tx_category")
    purchases = rows.where("tx_amount < 0").select(
        "card_number", "payee", F.col("tx_date").alias("_date"), (-F.col("tx_amount")).alias("_paid"),
        F.struct(
            "tx_date", F.col("statement_file_name").alias("purchase_file_name"), F.col("statement_id_in_file").alias("purchase_id_in_file"), "tx_category"
        ).alias("purchase"),
    )
    met = refunds.join(purchases, ["card_number", "payee"]).where("_date <= tx_date and _paid >= tx_amount")
    best = met.groupBy("statement_file_name", "statement_id_in_file").agg(F.max("purchase").alias("p"))
    return best.select("statement_file_name", "statement_id_in_file", "p.purchase_file_name", "p.purchase_id_in_file", "p.tx_category")
