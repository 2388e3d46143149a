"""Key columns shared by all layers."""

# A series is one product family in one store. It has at most one sales row per day, so the size of a
# window partitioned by series is bounded by the date range, regardless of store or family size.
SERIES_KEY = ["store_nbr", "family"]
SERIES_DAY_KEY = ["sale_date", *SERIES_KEY]
STORE_DAY_KEY = ["store_nbr", "sale_date"]

STORE_ATTRIBUTES = ["city", "province", "store_type", "store_cluster"]
