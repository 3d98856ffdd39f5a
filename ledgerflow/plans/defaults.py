"""Default parameters of the batch jobs in ``ledgerflow.plans``.

Every job takes these as keyword arguments; the defaults describe the
standard runs over the sample ledgers (2022 to 2024).
"""

from __future__ import annotations

import datetime as dt

from ledgerflow.functions.dates import Period

# The quarter the report jobs cover unless told otherwise.
REPORT_PERIOD = Period(dt.date(2024, 7, 1), dt.date(2024, 9, 30))
# The daily import-then-report job reports on the second half of the year.
DAILY_PERIOD = Period(dt.date(2024, 7, 1), dt.date(2024, 12, 31))
# All years of the ledgers.
WHOLE_PERIOD = Period(dt.date(2022, 1, 1), dt.date(2024, 12, 31))
# Worklists end on this day and reach back three calendar months.
WORKLIST_END = dt.date(2024, 9, 15)
WORKLIST_MONTHS = 3
# Back-fill range of the monthly jobs, as (first month, last month).
BACKFILL = ("2022-01", "2024-12")
# Unusual spending is looked for where a year of the ledgers lies before it.
UNUSUAL_MONTHS = ("2023-01", "2024-12")
# Month-end balances go back to the oldest archived statements.
BALANCE_MONTHS = ("2019-01", "2024-12")
# The day new loans are dated when no date is given.
TODAY = dt.date(2024, 12, 31)
