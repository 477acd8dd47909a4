"""DuckDB SQL equivalents of the final results of :mod:`shelfcast.streaming.scoring`."""

from shelfcast.plans.backtests_sql import ERROR_COLUMNS, SCORED
from shelfcast.plans.forecasts_sql import BASELINE_FORECAST

BASELINE_SCORES = BASELINE_FORECAST

ERROR_BY_WEEK_AND_DEPOT = f"""
WITH {SCORED} SELECT week_num, depot_id, {ERROR_COLUMNS} FROM scored GROUP BY week_num, depot_id
"""
