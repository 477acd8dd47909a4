"""DuckDB SQL equivalents of the non-random plans in :mod:`shelfcast.plans.sampling`."""

from shelfcast.plans.inputs_sql import HISTORY, KEYS, MEASURES

HISTORY_SLICE = f"""
WITH {HISTORY}
SELECT line_no, {KEYS}, {MEASURES} FROM history ORDER BY line_no LIMIT 10000 OFFSET 1000
"""
