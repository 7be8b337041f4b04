"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each constant lives beside its query's code; this module only collects them by
query name.  Tables are registered as views under their own names.
"""

from .operations import (
    FAILURE_REASON_MIX_SQL, HOURLY_OUTCOMES_SQL, PROXY_SUCCESS_RATE_SQL, RUN_STATS_SQL,
    URL_ATTEMPT_COUNTS_SQL,
)
from .reports import DELIVERY_DUPLICATES_SQL

ORACLE_SQL = {
    "run_stats": RUN_STATS_SQL,
    "hourly_outcomes": HOURLY_OUTCOMES_SQL,
    "failure_reason_mix": FAILURE_REASON_MIX_SQL,
    "url_attempt_counts": URL_ATTEMPT_COUNTS_SQL,
    "proxy_success_rate": PROXY_SUCCESS_RATE_SQL,
    "delivery_duplicates": DELIVERY_DUPLICATES_SQL,
}
