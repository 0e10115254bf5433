"""Incremental reports over a streamed ledger table, upserted into output tables."""

from aidledger.plans.reports import GRANT_LINES_SQL, PAYMENT_LINES_SQL, REPORT_GRANTED_PERIODS_SQL
from aidledger.streaming.jobs import (
    stream_granted_by_case,
    stream_granted_periods,
    stream_paid_by_date,
    stream_payment_totals_by_case,
)

STREAM_PAID_BY_DATE_SQL = f"""
WITH {PAYMENT_LINES_SQL}
SELECT pay_date, CAST(COALESCE(SUM(line_amount), 0) AS BIGINT) AS total
FROM payment_lines l JOIN rate_types rt ON rt.rate_type_code = l.rate_type_code
WHERE status = 'Utbetald' AND pay_date IS NOT NULL
GROUP BY pay_date
"""

STREAM_PAYMENT_TOTALS_BY_CASE_SQL = f"""
WITH {PAYMENT_LINES_SQL}
SELECT case_id,
       CAST(COALESCE(SUM(line_amount), 0) AS BIGINT) AS total,
       CAST(COALESCE(SUM(line_amount) FILTER (WHERE status = 'Utbetald'), 0) AS BIGINT) AS paid,
       CAST(COALESCE(SUM(line_amount) FILTER (WHERE status = 'Planerad'), 0) AS BIGINT) AS planned
FROM payment_lines GROUP BY case_id
"""

STREAM_GRANTED_BY_CASE_SQL = f"""
WITH {GRANT_LINES_SQL}
SELECT case_id, support_name, CAST(SUM(line_amount) AS BIGINT) AS amount
FROM grant_lines
WHERE ends_with(rate_id, '2009') AND rate_type_code IN (SELECT rate_type_code FROM rate_types)
GROUP BY case_id, support_name
"""

STREAM_GRANTED_PERIODS_SQL = REPORT_GRANTED_PERIODS_SQL

__all__ = [
    "STREAM_GRANTED_BY_CASE_SQL",
    "STREAM_GRANTED_PERIODS_SQL",
    "STREAM_PAID_BY_DATE_SQL",
    "STREAM_PAYMENT_TOTALS_BY_CASE_SQL",
    "stream_granted_by_case",
    "stream_granted_periods",
    "stream_paid_by_date",
    "stream_payment_totals_by_case",
]
