"""DuckDB SQL equivalents of the jobs in :mod:`shelfcast.plans.features`."""

from shelfcast.plans.encoding_sql import JOIN_LEVELS, LEVEL_COLUMNS
from shelfcast.plans.inputs_sql import (
    ATTRIBUTES,
    DIMENSIONS,
    HISTORY,
    JOIN_DIMENSIONS,
    KEYS,
    REQUESTS,
)

_CATEGORIES = (
    "product_id client_id route_id depot_id town state client_name pieces brand weight short_name"
).split()

_LEVEL_FEATURES = ", ".join(
    f"level{n}_mean, level{n}_median_week" for n in (1, 2, 3, 4)
)
_FEATURES = ", ".join(
    [
        _LEVEL_FEATURES,
        *(f"{c}_na, {c}_mean, {c}_count, {c}_median" for c in _CATEGORIES),
    ]
)
_MODEL_INPUTS = f"{KEYS}, weight, pieces, weight_per_piece, {_FEATURES}"

_FILLED = ", ".join(
    f"coalesce({c}, '-1') AS {c}" for c in f"{KEYS}, {ATTRIBUTES}".split(", ")
)

_JOIN_CATEGORIES = "".join(f"""
    LEFT JOIN (
        SELECT {c}, avg(log_demand) AS mean, count(*) AS n, median(log_demand) AS middle
        FROM known_filled GROUP BY {c}
    ) AS by_{c} USING ({c})""" for c in _CATEGORIES)
_CATEGORY_COLUMNS = ",".join(
    f"""
    ({c} = '-1')::INTEGER AS {c}_na,
    coalesce(by_{c}.mean, (SELECT mean FROM priors)) AS {c}_mean,
    coalesce(by_{c}.n, 0) AS {c}_count,
    coalesce(by_{c}.middle, (SELECT middle FROM priors)) AS {c}_median"""
    for c in _CATEGORIES
)

# The ``encoded`` CTE contains the rows of ``asked`` with features computed from ``known``.
_ENCODED = f"""
known_filled AS MATERIALIZED (SELECT {_FILLED}, log_demand FROM known),
priors AS MATERIALIZED (SELECT avg(log_demand) AS mean, median(log_demand) AS middle FROM known),
with_levels AS (SELECT row_id, log_demand, {_FILLED}, {LEVEL_COLUMNS} FROM asked {JOIN_LEVELS}),
encoded AS (SELECT with_levels.*, {_CATEGORY_COLUMNS} FROM with_levels {_JOIN_CATEGORIES})"""

REQUEST_FEATURES = f"""
WITH {HISTORY}, {REQUESTS}, {DIMENSIONS},
known AS MATERIALIZED (SELECT history.*, {ATTRIBUTES} FROM history {JOIN_DIMENSIONS}),
asked AS (
    SELECT id AS row_id, NULL AS log_demand, {KEYS}, {ATTRIBUTES} FROM requests {JOIN_DIMENSIONS}
),
{_ENCODED}
SELECT row_id AS id, {KEYS}, {ATTRIBUTES}, {_FEATURES} FROM encoded
"""

HOLDOUT_FEATURES = f"""
WITH {HISTORY}, {DIMENSIONS},
enriched AS MATERIALIZED (SELECT history.*, {ATTRIBUTES} FROM history {JOIN_DIMENSIONS}),
known AS (SELECT * FROM enriched WHERE week_num IN (3, 4, 5)),
asked AS (SELECT line_no AS row_id, * FROM enriched WHERE week_num NOT IN (3, 4, 5)),
{_ENCODED}
SELECT row_id AS line_no, log_demand, {KEYS}, {ATTRIBUTES}, {_FEATURES} FROM encoded
"""

TRAINING_MATRIX = f"""
SELECT line_no, if(week_num IN (6, 7), 'fit', 'validate') AS split_name, log_demand AS label,
    [{_MODEL_INPUTS}]::DOUBLE[] AS features
FROM ({HOLDOUT_FEATURES})
"""

FEATURE_DRIFT = f"""
WITH both_sides AS (
    SELECT 'fit' AS side, {_FEATURES} FROM ({HOLDOUT_FEATURES}) WHERE week_num IN (6, 7)
    UNION ALL
    SELECT 'request', {_FEATURES} FROM ({REQUEST_FEATURES})
)
SELECT side, feature, count(*) AS n_rows, count(*) FILTER (amount = -1) AS n_sentinel,
    avg(nullif(amount, -1)) AS mean_value, min(nullif(amount, -1)) AS min_value,
    max(nullif(amount, -1)) AS max_value
FROM both_sides UNPIVOT (amount FOR feature IN ({_FEATURES}))
GROUP BY side, feature
"""

FEATURE_TARGET_CORRELATION = f"""
WITH fit_rows AS (
    SELECT log_demand, {_MODEL_INPUTS} FROM ({HOLDOUT_FEATURES}) WHERE week_num IN (6, 7)
    UNION ALL BY NAME
    SELECT NULL AS log_demand
)
SELECT feature, count(amount) AS n_rows,
    CASE WHEN min(amount) = max(amount) OR min(log_demand) = max(log_demand) THEN NULL
        WHEN abs(corr(amount, log_demand)) < 1e-9 THEN 0
        ELSE corr(amount, log_demand) END AS correlation
FROM fit_rows UNPIVOT INCLUDE NULLS (amount FOR feature IN ({_MODEL_INPUTS}))
GROUP BY feature
"""
