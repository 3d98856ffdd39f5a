"""Ordered listings that people work through: categorise, link, settle.

Each listing filters one ledger to a period, optionally attaches category
names, and numbers the rows in a fixed order (``ordinal``). Unlabelled rows,
whose *joined* category is NULL, come first, so a dangling category id counts
as unlabelled. Text sorts in binary (code point) order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import Period
from ledgerflow.functions.ordering import with_ordinal
from ledgerflow.functions.text import contains_ignore_case

CARD_REPAYMENT_PATTERN = "INT CARD SERVICES"


def _with_category_names(df: DataFrame, categories: DataFrame) -> DataFrame:
    names = categories.select(
        F.col("id").alias("__category_id"), "category", "subcategory"
    )
    return df.join(names, df["tx_category"] == names["__category_id"], "left").drop("__category_id")


def _unlabelled_first() -> Column:
    return F.when(F.col("category").isNull(), 0).otherwise(1).asc()


def list_categories(categories: DataFrame) -> DataFrame:
    """All categories by category, then subcategory (NULLs last), then id."""
    return with_ordinal(
        categories.select("id", "category", "subcategory"),
        [
            F.col("category").asc_nulls_last(),
            F.col("subcategory").asc_nulls_last(),
            F.col("id").asc(),
        ],
    )


DEBIT_WORKLIST_COLUMNS = [
    "id",
    "bank",
    "account",
    "tx_amount",
    "category",
    "subcategory",
    "remarks",
    "recurrence",
    "description",
    "desc_json",
    "tx_date",
    "start_balance",
    "end_balance",
]


def debit_worklist(debits: DataFrame, categories: DataFrame, period: Period) -> DataFrame:
    """The period's debits, unlabelled first, then newest date and highest id."""
    rows = _with_category_names(debits.filter(period.contains("tx_date")), categories)
    return with_ordinal(
        rows.select(*DEBIT_WORKLIST_COLUMNS),
        [_unlabelled_first(), F.col("tx_date").desc_nulls_last(), F.col("id").desc()],
    )


def repayment_candidates(
    debits: DataFrame,
    categories: DataFrame,
    period: Period,
    pattern: str = CARD_REPAYMENT_PATTERN,
) -> DataFrame:
    """Debits of the period whose description holds ``pattern``, case ignored.

    Debits already linked from a card row stay in the list.
    """
    rows = debits.filter(period.contains("tx_date") & contains_ignore_case(F.col("description"), pattern))
    rows = _with_category_names(rows, categories)
    return with_ordinal(
        rows.select(*[c for c in DEBIT_WORKLIST_COLUMNS if c != "account"]),
        [_unlabelled_first(), F.col("tx_date").desc_nulls_last(), F.col("id").desc()],
    )


def manual_worklist(manual: DataFrame, categories: DataFrame, period: Period) -> DataFrame:
    """The period's manual rows, corrections included, unlabelled first."""
    rows = _with_category_names(manual.filter(period.contains("tx_date")), categories)
    return with_ordinal(
        rows.select(
            "id",
            "tx_amount",
            "category",
            "subcategory",
            "remarks",
            "recurrence",
            "description",
            "tx_date",
        ),
        [_unlabelled_first(), F.col("tx_date").desc_nulls_last(), F.col("id").desc()],
    )


def card_worklist(cards: DataFrame, categories: DataFrame, period: Period) -> DataFrame:
    """The period's card rows not linked to a repayment, unlabelled first, then
    newest date, file name ascending and position descending."""
    rows = cards.filter(F.col("direct_debit_link").isNull() & period.contains("tx_date"))
    rows = _with_category_names(rows, categories)
    return with_ordinal(
        rows.select(
            "statement_file_name",
            "statement_id_in_file",
            "tx_amount",
            "category",
            "subcategory",
            "remarks",
            "recurrence",
            "descriptions",
            "tx_date",
        ),
        [
            _unlabelled_first(),
            F.col("tx_date").desc_nulls_last(),
            F.col("statement_file_name").asc(),
            F.col("statement_id_in_file").desc(),
        ],
    )


def list_loans(loans: DataFrame, period: Period) -> DataFrame:
    """The period's loans and settlements, newest id first."""
    return with_ordinal(
        loans.filter(period.contains("tx_date")).select(
            "id",
            "tx_amount_borrowed",
            "is_settlement",
            "counterparty",
            "remarks",
            "tx_date",
            "currency",
            "foreign_amt_borrowed",
            "debit_tx_reference",
            "settling_loan_tx_link",
        ),
        [F.col("id").desc()],
    )


MANUAL_LIST_COLUMNS = ["id", "tx_amount", "currency", "description", "tx_date", "remarks"]


def list_manual(manual: DataFrame, period: Period) -> DataFrame:
    """Manual rows dated in the period, corrections included, newest id first."""
    return with_ordinal(
        manual.filter(period.contains("tx_date")).select(*MANUAL_LIST_COLUMNS),
        [F.col("id").desc()],
    )


def list_corrections(manual: DataFrame, period: Period) -> DataFrame:
    """Corrections whose corrected debit is dated in the period (by
    ``correcting_tx_date``, not the part's own date), newest id first."""
    return with_ordinal(
        manual.filter(period.contains("correcting_tx_date")).select(*MANUAL_LIST_COLUMNS),
        [F.col("id").desc()],
    )
