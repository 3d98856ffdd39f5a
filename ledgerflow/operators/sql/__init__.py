"""SQL for DuckDB that states what the report and listing queries return.

The tests run these statements over the same Parquet tables, registered as
views under their table names, and compare the results with the Spark jobs.
Parameters appear as ``@name@`` tokens.
"""

from __future__ import annotations

from importlib import resources

# Queries that read the shared report legs defined in statement_legs.sql.
_NEEDS_LEGS = {
    "loan_adjustments",
    "debit_leg",
    "card_leg",
    "manual_leg",
    "unified_ledger",
    "categorised_ledger",
    "expenditure_statement",
    "total_flow",
    "category_totals",
    "total_expenditure",
    "spend_hierarchy",
    "report_in_euros",
}


# Queries that read the monthly legs defined in monthly_legs.sql.
_NEEDS_MONTHLY = {"monthly_statements", "monthly_category_totals", "monthly_totals", "category_coverage"}

# Queries that read several heads; later heads join the first one's WITH list.
_MULTI_HEADS = {}

# Queries stated by a shared template with fixed parameters.
_TEMPLATES = {
    "set_category": (
        "set_field",
        {
            "field": "tx_category",
            "column": "tx_category",
            "value": "category_id",
            "valid": "category_id IS NOT NULL AND EXISTS (SELECT 1 FROM tx_categories k WHERE k.id = category_id)",
        },
    ),
    "set_remarks": ("set_field", {"field": "remarks", "column": "remarks", "value": "text_value", "valid": "true"}),
    "set_recurrence": (
        "set_field",
        {
            "field": "recurrence",
            "column": "recurrence",
            "value": "text_value",
            "valid": "text_value IS NULL OR text_value IN ('Monthly', 'Yearly')",
        },
    ),
    "delete_categories": (
        "delete_rows",
        {"table": "tx_categories", "action": "delete_category", "request_col": "category_id"},
    ),
    "delete_manual": (
        "delete_rows",
        {"table": "manual_transactions", "action": "delete_manual", "request_col": "manual_id"},
    ),
    "delete_loans": ("delete_rows", {"table": "loans", "action": "delete_loan", "request_col": "loan_id"}),
}


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _continue_with(head: str) -> str:
    """A head's CTE list, to follow another head: its WITH becomes a comma."""
    body = "\n".join(line for line in head.splitlines() if not line.startswith("--"))
    return "," + body.lstrip()[len("WITH"):]


_PARTS = (
    "statement_legs.sql",
    "monthly_legs.sql",
    "card_records.sql",
    "mt940_entries.sql",
    "set_field.sql",
    "delete_rows.sql",
    "link_loans.sql",
)


def available() -> list[str]:
    """Every query name that has a DuckDB statement."""
    files = {
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name not in _PARTS
    }
    return sorted(files | set(_TEMPLATES))
