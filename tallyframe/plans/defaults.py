"""Parameters the ready-made queries run with when the caller gives none.

Scheduled runs pass their own run time; the defaults are fixed so that a
query gives the same rows on every run over the same tables.
"""

from __future__ import annotations

from datetime import date, datetime

# Run time stamped on revenue snapshots; with YEARS_BACK it reports June 2024.
REPORT_AS_OF = datetime(2025, 6, 15, 12, 0, 0)
YEARS_BACK = 1
# Run time stamped on the monthly history.
HISTORY_AS_OF = datetime(2026, 2, 1, 6, 0, 0)
SOURCE = "orders"

# Ledger runs: two months, one of them twice, and one month without lines.
LEDGER_RUNS = (
    datetime(2024, 1, 15, 9, 0, 0),
    datetime(2024, 2, 15, 9, 0, 0),
    datetime(2024, 2, 20, 9, 30, 0),
    datetime(2031, 5, 1, 8, 0, 0),
)
# Ledger clear sequence: append a, append b, clear, append c.
LEDGER_CLEAR_RUNS = (
    datetime(2023, 11, 10, 7, 0, 0),
    datetime(2023, 12, 10, 7, 0, 0),
    datetime(2024, 3, 10, 7, 0, 0),
)

# Reference dates of the customer and loan reports.
RFM_AS_OF = date(2025, 1, 1)
BALANCE_AS_OF = date(2024, 6, 30)

# The loan portfolio's valuation: its date and the annual market rates in percent.
VALUE_AS_OF = date(2024, 12, 31)
MARKET_RATES = (0, 5, 10, 15, 20, 25, 30)

# Late line changes: whole days after the order date.
LATE_MIN_DAYS = 30

# Incremental jobs: the change batch starts at UPSERT_CUTOFF; the fact is
# refreshed in runs ending at each of FACT_CUTOFFS, then once more for the rest.
UPSERT_CUTOFF = datetime(2024, 1, 1, 0, 0, 0)
FACT_CUTOFFS = (
    datetime(2021, 1, 1, 0, 0, 0),
    datetime(2023, 1, 1, 0, 0, 0),
    datetime(2024, 7, 1, 0, 0, 0),
)

# Sales restatements compare what was known at this moment with now.
RESTATEMENT_CUTOFF = datetime(2025, 1, 1, 0, 0, 0)

STATEMENT_SUBJECT = "Your loan amortization schedule"
WAREHOUSE_DATABASE = "order_star"
VIEWS_DATABASE = "order_star_views"
