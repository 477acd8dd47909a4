"""DuckDB reference queries for :mod:`shelfcast.plans.backtests`."""

from shelfcast.plans.forecasts_sql import BASELINE_PREDICTIONS
from shelfcast.plans.inputs_sql import DEPOTS, HISTORY, PRODUCTS

_RAW_RMSLE = "sqrt(avg(pow(prediction - log_demand, 2)))"
_RMSLE = f"if({_RAW_RMSLE} < 1e-9, 0, {_RAW_RMSLE}) AS rmsle"

ERROR_COLUMNS = f"""
    count(*) AS n_rows, {_RMSLE}, sum(adj_demand)::BIGINT AS actual_units,
    sum(units) AS forecast_units"""

SCORED = f"""{HISTORY},
known AS (SELECT * FROM history WHERE week_num <= 7),
tested AS (SELECT * FROM history WHERE week_num > 7 AND EXISTS (SELECT 1 FROM known)),
scored AS ({BASELINE_PREDICTIONS.format(known="known", rows="tested")})"""

BASELINE_BACKTEST = f"""
WITH {SCORED}
SELECT week_num, answered_by, {ERROR_COLUMNS} FROM scored GROUP BY week_num, answered_by
"""

ERROR_BY_SEGMENT = f"""
WITH {SCORED}, {PRODUCTS}, {DEPOTS},
segments AS (
    SELECT scored.*, unnest(['state', 'town', 'brand']) AS segment_kind,
        unnest([state, town, brand]) AS segment
    FROM scored LEFT JOIN products USING (product_id) LEFT JOIN depots USING (depot_id)
)
SELECT segment_kind, segment, {ERROR_COLUMNS} FROM segments GROUP BY segment_kind, segment
"""

WORST_PRODUCTS_PER_DEPOT = f"""
WITH {SCORED},
totals AS (
    SELECT depot_id, product_id, count(*) AS n_rows,
        round(sum(pow(prediction - log_demand, 2)), 6) AS squared_error
    FROM scored GROUP BY depot_id, product_id
)
SELECT depot_id,
    row_number() OVER (PARTITION BY depot_id ORDER BY squared_error DESC, product_id)::INTEGER
        AS place,
    product_id, n_rows, squared_error
FROM totals QUALIFY place <= 10
"""

SIMPLE_FORECAST_ERRORS = f"""
WITH {SCORED},
by_product AS (SELECT product_id, avg(log_demand) AS of_product FROM known GROUP BY ALL),
by_client AS (SELECT client_id, avg(log_demand) AS of_client FROM known GROUP BY ALL),
last_week AS (
    SELECT product_id, client_id, median(log_demand) AS of_last_week
    FROM known WHERE week_num = (SELECT max(week_num) FROM known) GROUP BY ALL
),
candidates AS (
    SELECT week_num, log_demand, prediction AS of_pair, of_product, of_client, of_last_week,
        (SELECT avg(log_demand) FROM known) AS of_all
    FROM scored
    LEFT JOIN by_product USING (product_id)
    LEFT JOIN by_client USING (client_id)
    LEFT JOIN last_week USING (product_id, client_id)
),
predictions AS (
    SELECT week_num, log_demand,
        unnest(['global', 'product', 'client', 'pair', 'last_week']) AS forecaster,
        unnest([
            of_all, coalesce(of_product, of_all), coalesce(of_client, of_all), of_pair,
            coalesce(of_last_week, of_pair)
        ]) AS prediction
    FROM candidates
)
SELECT forecaster, week_num, count(*) AS n_rows, {_RMSLE}
FROM predictions GROUP BY forecaster, week_num
"""

ROLLING_BACKTEST = f"""
WITH {HISTORY},
cases AS (SELECT *, unnest([1, 2]) AS horizon FROM history),
tested AS (SELECT *, week_num - horizon AS cutoff FROM cases),
scored AS (
    SELECT week_num, horizon, log_demand,
        (
            SELECT avg(log_demand) FROM history WHERE week_num <= tested.cutoff
                AND product_id = tested.product_id AND client_id = tested.client_id
        ) AS of_pair,
        (
            SELECT avg(log_demand) FROM history
            WHERE week_num <= tested.cutoff AND product_id = tested.product_id
        ) AS of_product,
        (SELECT avg(log_demand) FROM history WHERE week_num <= tested.cutoff) AS of_all
    FROM tested
)
SELECT week_num, horizon, count(of_pair) AS n_pair,
    count(of_product) - count(of_pair) AS n_product, count(*) - count(of_product) AS n_global,
    {_RMSLE}
FROM (SELECT *, coalesce(of_pair, of_product, of_all) AS prediction FROM scored)
WHERE of_all IS NOT NULL
GROUP BY week_num, horizon
"""
