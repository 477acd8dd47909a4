"""Models that are fitted on historical data and then applied to new rows."""
