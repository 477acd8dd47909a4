"""Column names and column groups shared across the library."""

WEEK = "week_num"
DEMAND = "adj_demand"
LOG_DEMAND = "log_demand"

# A model's estimate of log demand.
PREDICTION = "prediction"

# Row identifiers for the history, requests and combined tables, respectively.
ROW_IDS = ("line_no", "id", "row_id")

# Key and measure columns of a delivery record.
KEYS = (WEEK, "depot_id", "channel_id", "route_id", "client_id", "product_id")
MEASURES = ("sales_units", "sales_pesos", "returns_units", "returns_pesos", DEMAND)

# Dimension attributes added during enrichment.
PRODUCT_ATTRIBUTES = ("short_name", "brand", "weight", "pieces", "weight_per_piece")
DEPOT_ATTRIBUTES = ("town", "state")
CLIENT_ATTRIBUTES = ("client_name",)
ATTRIBUTES = (*PRODUCT_ATTRIBUTES, *DEPOT_ATTRIBUTES, *CLIENT_ATTRIBUTES)

# Ordered from coarsest to finest grain. Level N of the hierarchy is its first N keys.
HIERARCHY = ("product_id", "client_id", "route_id", "depot_id")
PAIR = HIERARCHY[:2]

# Grouping keys for demand statistics.
LOOKUP_KEYS = {
    "product": ("product_id",),
    "client": ("client_id",),
    "route": ("route_id",),
    "depot": ("depot_id",),
    "product_client": HIERARCHY[:2],
    "product_client_route": HIERARCHY[:3],
    "product_client_route_depot": HIERARCHY,
}
