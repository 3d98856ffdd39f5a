"""Declared schemas of the ledger, landing and request tables.

Money is DECIMAL(18,2); sums of money widen to DECIMAL(28,2). Dates are DATE,
delivery times TIMESTAMP, ids BIGINT.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)

_SIMPLE = {
    "BIGINT": T.LongType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
    "DECIMAL(18,2)": MONEY,
    "FLOAT": T.FloatType(),
    "BOOLEAN": T.BooleanType(),
    "ARRAY<STRING>": T.ArrayType(T.StringType()),
}


def _struct(columns: str) -> T.StructType:
    """A struct from ``"name TYPE, name TYPE"`` with the column types used here."""
    fields = []
    for item in columns.split(", "):
        name, kind = item.strip().split(" ", 1)
        fields.append(T.StructField(name, _SIMPLE[kind.strip()]))
    return T.StructType(fields)


CATEGORIES = _struct("id BIGINT, category STRING, subcategory STRING")

DEBITS = _struct(
    "id BIGINT, tx_date DATE, tx_amount DECIMAL(18,2), start_balance DECIMAL(18,2), "
    "end_balance DECIMAL(18,2), account STRING, currency STRING, description STRING, "
    "desc_json STRING, bank STRING, tx_category BIGINT, remarks STRING, recurrence STRING"
)

CARDS = _struct(
    "statement_file_name STRING, statement_id_in_file BIGINT, card_number STRING, "
    "tx_amount DECIMAL(18,2), country_code STRING, tx_date DATE, descriptions ARRAY<STRING>, "
    "exchange_rate FLOAT, foreign_amount DECIMAL(18,2), foreign_currency STRING, "
    "tx_category BIGINT, remarks STRING, recurrence STRING, direct_debit_link BIGINT"
)

MANUAL = _struct(
    "id BIGINT, tx_amount DECIMAL(18,2), tx_date DATE, description STRING, remarks STRING, "
    "currency STRING, tx_category BIGINT, recurrence STRING, correcting_debit_tx_ref BIGINT, "
    "correcting_tx_date DATE"
)

LOANS = _struct(
    "id BIGINT, tx_amount_borrowed DECIMAL(18,2), counterparty STRING, remarks STRING, "
    "tx_date DATE, currency STRING, foreign_amt_borrowed DECIMAL(18,2), is_settlement BOOLEAN, "
    "settling_loan_tx_link BIGINT, debit_tx_reference BIGINT, manual_tx_reference BIGINT, "
    "credit_tx_stmt_file_ref STRING, credit_tx_stmt_id_ref BIGINT"
)

TAB_FILES = _struct("file_path STRING, delivered_at TIMESTAMP, content STRING")
MT940_FILES = TAB_FILES

CARD_RECORD = _struct(
    "card_number STRING, amount STRING, country_code STRING, date STRING, "
    "descriptions ARRAY<STRING>, exchange_rate STRING, foreign_amount STRING, "
    "foreign_currency STRING"
)
CARD_STATEMENT_RECORDS = T.StructType(
    [
        T.StructField("statement_file_name", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("transactions", T.ArrayType(CARD_RECORD)),
    ]
)

ANNOTATION_REQUESTS = _struct(
    "request_id BIGINT, ledger STRING, debit_id BIGINT, manual_id BIGINT, "
    "statement_file_name STRING, statement_id_in_file BIGINT, field STRING, "
    "category_id BIGINT, text_value STRING, requested_at TIMESTAMP"
)

ENTRY_REQUESTS = _struct(
    "request_id BIGINT, action STRING, debit_id BIGINT, manual_id BIGINT, loan_id BIGINT, "
    "category_id BIGINT, tx_amount DECIMAL(18,2), tx_date DATE, currency STRING, "
    "description STRING, remarks STRING, counterparty STRING, foreign_amount DECIMAL(18,2), "
    "category STRING, subcategory STRING, requested_at TIMESTAMP"
)

LINK_REQUESTS = _struct(
    "request_id BIGINT, kind STRING, loan_id BIGINT, debit_id BIGINT, manual_id BIGINT, "
    "statement_file_name STRING, statement_id_in_file BIGINT, settle_date DATE, "
    "requested_at TIMESTAMP"
)

# Table name to declared schema, for every table the jobs read.
TABLES = {
    "tx_categories": CATEGORIES,
    "debit_transactions": DEBITS,
    "debit_archive": DEBITS,
    "credit_card_transactions": CARDS,
    "manual_transactions": MANUAL,
    "loans": LOANS,
    "tab_files": TAB_FILES,
    "mt940_files": MT940_FILES,
    "card_statement_records": CARD_STATEMENT_RECORDS,
    "annotation_requests": ANNOTATION_REQUESTS,
    "entry_requests": ENTRY_REQUESTS,
    "link_requests": LINK_REQUESTS,
}

# Ledger tables are written with rows sorted by date inside each file, so the
# Parquet row-group statistics let the period filters skip row groups.
WRITE_ORDER = {
    "debit_transactions": ("tx_date",),
    "credit_card_transactions": ("tx_date",),
    "manual_transactions": ("tx_date",),
    "loans": ("tx_date",),
}

LEDGER_TABLES = (
    "tx_categories",
    "debit_transactions",
    "credit_card_transactions",
    "manual_transactions",
    "loans",
)

# Natural key of an imported debit row: every imported column but desc_json.
DEBIT_NATURAL_KEY = (
    "tx_date",
    "tx_amount",
    "start_balance",
    "end_balance",
    "account",
    "currency",
    "description",
    "bank",
)

# Ledger keys are unique: ``id`` in the category, debit, manual and loan tables,
# this pair in the card table. Joins against a ledger rely on it and do not
# de-duplicate the ledger side first.
CARD_KEY = ("statement_file_name", "statement_id_in_file")

# Columns a card import overwrites; the others are hand-made annotations.
CARD_IMPORTED = (
    "card_number",
    "tx_amount",
    "country_code",
    "tx_date",
    "descriptions",
    "exchange_rate",
    "foreign_amount",
    "foreign_currency",
)
