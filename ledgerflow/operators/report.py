"""The expenditure report: where did the money go in a period?

The three ledgers overlap. A debit can be replaced by manual corrections, a
card repayment debit pays for card rows already listed, and part of a payment
may have been lent to someone. The report turns each ledger into *legs* with
one common shape, removes the double counting, nets out loans, attaches the
category names and negates amounts so that spending is positive.

Every stage is a lazy DataFrame. Filters on the date columns reach the Parquet
scans; anti-join keys are de-duplicated before the join so that a debit linked
from many rows is a single key, and loans are summed per debit before they are
joined so they cannot fan a debit out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import Period
from ledgerflow.functions.ordering import with_ordinal
from ledgerflow.functions.text import array_text
from ledgerflow.schemas import MONEY, MONEY_SUM
from ledgerflow.sources.tables import Ledgers

STATEMENT_COLUMNS = [
    "tx_amount",
    "source",
    "id",
    "category",
    "subcategory",
    "remarks",
    "description",
    "tx_date",
]
DEFAULT_EXCLUDED = ("Foreign Transfer",)
DEFAULT_LOOKBACK_MONTHS = 1
NOT_AVAILABLE = "na"


# ---------------------------------------------------------------- loans, removals


def loan_adjustments(loans: DataFrame, period: Period) -> DataFrame:
    """Sum of ``tx_amount_borrowed`` per linked debit over loans dated in the period.

    Settled loans and settlement rows count too; links to manual or card rows
    play no part in the report.
    """
    return (
        loans.filter(period.contains("tx_date") & F.col("debit_tx_reference").isNotNull())
        .groupBy("debit_tx_reference")
        .agg(F.sum("tx_amount_borrowed").cast(MONEY_SUM).alias("tx_amount_borrowed"))
    )


def corrected_debit_ids(manual: DataFrame, period: Period) -> DataFrame:
    """Distinct ids of debits replaced by a correction whose ``correcting_tx_date``
    lies in the period."""
    return (
        manual.filter(
            period.contains("correcting_tx_date") & F.col("correcting_debit_tx_ref").isNotNull()
        )
        .select(F.col("correcting_debit_tx_ref").alias("id"))
        .distinct()
    )


def repaid_debit_ids(cards: DataFrame, period: Period, lookback_months: int) -> DataFrame:
    """Distinct ids of debits linked from a card row dated from ``lookback_months``
    before the period start through its end."""
    window = Period(period.lookback_start(lookback_months), period.end)
    return (
        cards.filter(window.contains("tx_date") & F.col("direct_debit_link").isNotNull())
        .select(F.col("direct_debit_link").alias("id"))
        .distinct()
    )


def drop_corrected_debits(debits: DataFrame, manual: DataFrame, period: Period) -> DataFrame:
    """Debits, of any date, that no correction dated in the period replaces."""
    return debits.join(corrected_debit_ids(manual, period), on="id", how="left_anti")


def drop_card_repayments(
    debits: DataFrame,
    cards: DataFrame,
    period: Period,
    lookback_months: int = DEFAULT_LOOKBACK_MONTHS,
) -> DataFrame:
    """Debits, of any date, that no card row in the look-back window links to.

    A debit linked only from older card rows stays, so that repayment counts
    as spending.
    """
    return debits.join(repaid_debit_ids(cards, period, lookback_months), on="id", how="left_anti")


# ---------------------------------------------------------------- legs


def _debit_leg_columns(amount: Column) -> list[Column]:
    return [
        F.concat(F.lit("debit:"), F.col("bank")).alias("source"),
        F.col("id").cast("string").alias("id"),
        amount.cast(MONEY).alias("tx_amount"),
        F.col("tx_category").alias("tx_category_id"),
        F.col("remarks"),
        F.when(F.col("bank") == "abn_current", F.col("desc_json"))
        .otherwise(F.col("description"))
        .alias("description"),
        F.col("tx_date"),
    ]


def _card_leg_columns() -> list[Column]:
    return [
        F.lit("credit").alias("source"),
        F.concat(
            F.col("statement_file_name"), F.lit(", "), F.col("statement_id_in_file").cast("string")
        ).alias("id"),
        F.col("tx_amount"),
        F.col("tx_category").alias("tx_category_id"),
        F.col("remarks"),
        array_text(F.col("descriptions")).alias("description"),
        F.col("tx_date"),
    ]


def _manual_leg_columns() -> list[Column]:
    return [
        F.lit("manual").alias("source"),
        F.col("id").cast("string").alias("id"),
        F.col("tx_amount"),
        F.col("tx_category").alias("tx_category_id"),
        F.col("remarks"),
        F.col("description"),
        F.col("tx_date"),
    ]


def debit_leg(
    debits: DataFrame,
    manual: DataFrame,
    cards: DataFrame,
    loans: DataFrame,
    period: Period,
    lookback_months: int = DEFAULT_LOOKBACK_MONTHS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """The period's debits that survive both removals, with linked loans netted out.

    ``keep`` names further columns of the debits to hand on."""
    kept = drop_card_repayments(
        drop_corrected_debits(debits.filter(period.contains("tx_date")), manual, period),
        cards,
        period,
        lookback_months,
    )
    adjustments = loan_adjustments(loans, period).withColumnRenamed("debit_tx_reference", "id")
    netted = kept.join(adjustments, on="id", how="left")
    amount = F.col("tx_amount") - F.coalesce(F.col("tx_amount_borrowed"), F.lit(0))
    return netted.select(*_debit_leg_columns(amount), *keep)


def card_leg(cards: DataFrame, period: Period) -> DataFrame:
    """The period's card rows not linked to a repayment debit."""
    return cards.filter(
        F.col("direct_debit_link").isNull() & period.contains("tx_date")
    ).select(*_card_leg_columns())


def manual_leg(manual: DataFrame, period: Period, keep: Sequence[str] = ()) -> DataFrame:
    """Manual rows dated in the period, corrections included, with the further columns in ``keep``."""
    return manual.filter(period.contains("tx_date")).select(*_manual_leg_columns(), *keep)


def unified_ledger(
    ledgers: Ledgers, period: Period, lookback_months: int = DEFAULT_LOOKBACK_MONTHS
) -> DataFrame:
    """All legs of the period, nothing merged: ids are unique only with ``source``."""
    return (
        debit_leg(ledgers.debits, ledgers.manual, ledgers.cards, ledgers.loans, period, lookback_months)
        .unionByName(card_leg(ledgers.cards, period))
        .unionByName(manual_leg(ledgers.manual, period))
    )


def categorise(legs: DataFrame, categories: DataFrame) -> DataFrame:
    """Attach category names; a NULL, dangling or NULL-valued category reads ``na``.

    The category table is small, so Spark's size-checked automatic broadcast
    turns this into a map-side join; a large table falls back to a shuffle join.
    """
    names = categories.select(
        F.col("id").alias("tx_category_id"),
        F.col("category").alias("_category"),
        F.col("subcategory").alias("_subcategory"),
    )
    joined = legs.join(names, on="tx_category_id", how="left")
    head = ["source", "id", "tx_amount"]
    tail = [c for c in legs.columns if c not in head and c != "tx_category_id"]
    return joined.select(
        *head,
        F.coalesce(F.col("_category"), F.lit(NOT_AVAILABLE)).alias("category"),
        F.coalesce(F.col("_subcategory"), F.lit(NOT_AVAILABLE)).alias("subcategory"),
        *tail,
    )


def categorised_ledger(
    ledgers: Ledgers, period: Period, lookback_months: int = DEFAULT_LOOKBACK_MONTHS
) -> DataFrame:
    return categorise(unified_ledger(ledgers, period, lookback_months), ledgers.categories)


# ---------------------------------------------------------------- statement


def statement_order() -> list[Column]:
    """Largest spend first, then newest, then source and id in binary order."""
    return [
        F.col("tx_amount").desc_nulls_last(),
        F.col("tx_date").desc_nulls_last(),
        F.col("source").asc(),
        F.col("id").asc(),
    ]


def to_statement(categorised: DataFrame, excluded: Sequence[str]) -> DataFrame:
    """Categorised rows without the excluded categories, spending positive; further columns stay."""
    kept = categorised
    if excluded:
        kept = kept.filter(~F.col("category").isin(list(excluded)))
    return kept.select(
        (-F.col("tx_amount")).cast(MONEY).alias("tx_amount"),
        *[F.col(c) for c in STATEMENT_COLUMNS[1:]],
        *[F.col(c) for c in kept.columns if c not in STATEMENT_COLUMNS + ["tx_amount"]],
    )


def statement_rows(
    ledgers: Ledgers,
    period: Period,
    lookback_months: int = DEFAULT_LOOKBACK_MONTHS,
    excluded: Sequence[str] = DEFAULT_EXCLUDED,
) -> DataFrame:
    """The statement's rows, unsorted: enough for totals, which need no order."""
    return to_statement(categorised_ledger(ledgers, period, lookback_months), excluded)


def expenditure_statement(
    ledgers: Ledgers,
    period: Period,
    lookback_months: int = DEFAULT_LOOKBACK_MONTHS,
    excluded: Sequence[str] = DEFAULT_EXCLUDED,
    numbered: bool = True,
) -> DataFrame:
    """Every real spending and income row of the period once, spending positive,
    largest first, with its 1-based ``ordinal``.

    Excluded categories are compared exactly. Currency is not looked at. Rows
    that needn't be ``numbered`` are only sorted, not stored for it.
    """
    rows = statement_rows(ledgers, period, lookback_months, excluded)
    return order_statement(rows) if numbered else rows.orderBy(*statement_order())


def order_statement(rows: DataFrame) -> DataFrame:
    """Sort statement rows (largest spend first) and number them."""
    return with_ordinal(rows, statement_order())


# ---------------------------------------------------------------- totals


def total_flow(statement: DataFrame) -> DataFrame:
    """Spending minus income over the statement; 0 for an empty statement."""
    return statement.agg(
        F.coalesce(F.sum("tx_amount"), F.lit(0)).cast(MONEY_SUM).alias("total_flow")
    )


def category_totals(statement: DataFrame, ordered: bool = True) -> DataFrame:
    """Net total per (category, subcategory), largest first; refunds net within
    their group and negative groups stay."""
    totals = statement.groupBy("category", "subcategory").agg(
        F.sum("tx_amount").cast(MONEY_SUM).alias("tx_amount")
    )
    if not ordered:
        return totals
    return with_ordinal(
        totals,
        [F.col("tx_amount").desc_nulls_last(), F.col("category").asc(), F.col("subcategory").asc()],
    )


def total_expenditure(totals: DataFrame) -> DataFrame:
    """Sum of the groups with a positive net total, or 0: positive groups, not rows."""
    return totals.filter(F.col("tx_amount") > 0).agg(
        F.coalesce(F.sum("tx_amount"), F.lit(0)).cast(MONEY_SUM).alias("total_expenditure")
    )


def spend_hierarchy(totals: DataFrame) -> DataFrame:
    """Positive groups as leaves (level 2), their category sums (level 1) and the
    grand total (level 0, present even when there are no leaves)."""
    leaves = totals.filter(F.col("tx_amount") > 0).select(
        F.lit(2).alias("level"), "category", "subcategory", F.col("tx_amount").cast(MONEY_SUM)
    )
    parents = leaves.groupBy("category").agg(
        F.lit(1).alias("level"),
        F.lit(None).cast("string").alias("subcategory"),
        F.sum("tx_amount").cast(MONEY_SUM).alias("tx_amount"),
    )
    root = leaves.agg(
        F.lit(0).alias("level"),
        F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("string").alias("subcategory"),
        F.coalesce(F.sum("tx_amount"), F.lit(0)).cast(MONEY_SUM).alias("tx_amount"),
    )
    cols = ["level", "category", "subcategory", "tx_amount"]
    return (
        leaves.select(*cols)
        .unionByName(parents.select(*cols))
        .unionByName(root.select(*cols))
        .withColumn("level", F.col("level").cast("int"))
    )
