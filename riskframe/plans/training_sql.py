"""DuckDB SQL equivalents of the `training` job steps that require no model fitting."""

from riskframe.plans.shared_sql import HISTORY_CTE, parsed_time_subquery

LOAN_HISTORIES = f"""
WITH {HISTORY_CTE}
SELECT loan_id, customer_id, epoch_us(issued_at - max(started_at)) // 86400000000 AS recency,
    count(transaction_id) AS frequency, coalesce(fsum(amount) FILTER (amount > 0), 0) AS monetary, has_defaulted
FROM loan_outcomes JOIN {parsed_time_subquery("history")} USING (customer_id)
WHERE started_at < issued_at GROUP BY loan_id, customer_id, issued_at, has_defaulted"""
