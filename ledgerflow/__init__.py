"""ledgerflow: bank-ledger analytics on Spark.

Statement ingestion, bulk edits, linking and the expenditure report, written as
DataFrame jobs over many accounts. Operators are pure functions from DataFrames
to DataFrames; only ``sources``, ``plans`` and ``streaming`` touch storage.
"""

from ledgerflow.functions.dates import Period

__all__ = ["Period"]
