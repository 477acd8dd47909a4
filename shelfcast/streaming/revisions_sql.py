"""DuckDB SQL equivalents of the final results of :mod:`shelfcast.streaming.revisions`."""

from shelfcast.plans.corrections_sql import REVISED_HISTORY, LATEST_REVISIONS_CTE
from shelfcast.plans.inputs_sql import REVISIONS

LATEST_REVISIONS = f"""
WITH {LATEST_REVISIONS_CTE} SELECT * REPLACE (make_timestamp(epoch_us(issued_at)) AS issued_at) FROM winners
"""

DAILY_REVISION_COUNTS = f"""
WITH {REVISIONS}
SELECT make_timestamp(epoch_us(issued_at))::DATE AS issue_date, depot_id,
    count(DISTINCT revision_no) AS n_revisions, min(week_num) AS oldest_week,
    max(week_num) AS newest_week
FROM revisions GROUP BY issue_date, depot_id
"""

REVISED_TOTALS = f"""
SELECT week_num, depot_id, count(*) AS n_rows, count(*) FILTER (outcome <> 'kept') AS n_revised,
    sum(sales_units)::BIGINT AS sales_units, sum(returns_units)::BIGINT AS returns_units,
    sum(adj_demand)::BIGINT AS demand_units
FROM ({REVISED_HISTORY}) GROUP BY week_num, depot_id
"""
