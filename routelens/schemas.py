"""Column groups and explicit input schemas. Schemas are never inferred from data."""

CHAIN_KEY = ("chain_id",)
CHAIN_DAY_KEY = ("chain_id", "date")
VENUE_KEY = ("chain_id", "dex_name")
VENUE_DAY_KEY = ("chain_id", "date", "dex_name")
VENUE_HOUR_KEY = ("chain_id", "date", "hour", "dex_name")
TOKEN_PAIR_KEY = ("chain_id", "input_token", "output_token")
ORDER_KEY = ("chain_id", "order_id")

MEASURES = ("usage_count", "total_weight", "unique_orders")

# Rows that match on all of these columns are duplicates of the same swap.
SWAP_DEDUP_KEY = (
    "chain_id",
    "date",
    "hour",
    "order_id",
    "input_token",
    "output_token",
    "request",
    "block_time",
)

# Maps upstream field names to column names.
UPSTREAM_FIELDS = {
    "orderId": "order_id",
    "inputToken": "input_token",
    "outputToken": "output_token",
    "request": "request",
    "BlockTime": "block_time",
}

PARTITION_SCHEMA = "chain string, date date, hour int"
_SWAP_SCHEMA = "order_id string, input_token string, output_token string, request string, block_time string"
_USAGE_SCHEMA = (
    "dex_name string, usage_count bigint, total_weight bigint, unique_orders bigint"
)

DATASET_TABLES = {
    "swaps": f"{PARTITION_SCHEMA}, {_SWAP_SCHEMA}, file_id bigint",
    "listing_swaps": f"{PARTITION_SCHEMA}, {_SWAP_SCHEMA}",
    "swap_feed": f"line_id bigint, {PARTITION_SCHEMA}, line string",
    "source_files": "file_id bigint, path string, size_bytes bigint, modified_at timestamp",
    "stored_hourly": f"chain_id string, date date, hour int, {_USAGE_SCHEMA}, created_at timestamp",
    "stored_daily": f"chain_id string, date date, {_USAGE_SCHEMA}, created_at timestamp",
    "stored_totals": f"chain_id string, {_USAGE_SCHEMA}, first_seen date, last_updated timestamp",
    "run_log": (
        "run_id bigint, chain_id string, run_date date, start_time timestamp, end_time timestamp, "
        "status string, records_processed bigint, error_message string, created_at timestamp"
    ),
    "chain_config": "chain_id string",
    "excluded_tokens": "token string, note string",
}
