"""Warehouse table schemas and related constants.

All timestamps are ``timestamp_ntz`` in UTC, and an SCD2 version is valid over ``[start_date, end_date)``.
"""

from datetime import datetime

# Sentinel end date for current warehouse and user versions. Current product and fact versions use null instead.
OPEN_END_DATE = datetime(9999, 12, 31, 23, 59, 59)

# Stock strictly below this many units is low.
LOW_STOCK_THRESHOLD = 10

# Stock of at least this many units counts as restocked.
RESTOCKED_THRESHOLD = 20

# A product-warehouse pair is keyed by IDs or, in alerts and reconciliation, by names.
INVENTORY_KEYS = ["product_id", "warehouse_id"]
NAME_COLUMNS = ["product_name", "warehouse_name"]

# A product-warehouse pair's stock level in staging, the CDC log and the fact table.
STOCK_COLUMNS = ["stg_stock", "brz_stock", "fct_stock"]

PRODUCT_ATTRIBUTES = ["product_name", "category", "brand", "base_price"]
USER_ATTRIBUTES = ["name", "gender", "member_tier", "date_of_birth"]

# Key columns of a scheduled job run, and its terminal statuses in descending order of precedence.
RUN_KEY_COLUMNS = ["job_name", "run_id"]
TERMINAL_STATUSES = ["FAILURE", "CANCELED", "SUCCESS"]

_RAW_RECORD_SCHEMA = (
    "record_id bigint, modified_at timestamp_ntz, header string, line string"
)
_PRODUCT_FIELDS = (
    "product_id string, product_name string, category string, brand string"
)
_INVENTORY_KEY_FIELDS = "product_id string, warehouse_id string"
_USER_FIELDS = (
    "user_id bigint, name string, gender string, member_tier string, date_of_birth date"
)
_VALIDITY_FIELDS = (
    "start_date timestamp_ntz, end_date timestamp_ntz, is_current boolean"
)

# Tables populated by feed providers, external systems or earlier loads.
SOURCE_TABLES = {
    "product_feed": _RAW_RECORD_SCHEMA,
    "inventory_feed": _RAW_RECORD_SCHEMA,
    "stg_products": f"{_PRODUCT_FIELDS}, base_price double, update_at timestamp_ntz",
    "stg_inventory": (
        f"{_INVENTORY_KEY_FIELDS}, warehouse_name string, stock_level bigint, "
        "last_stock_check timestamp_ntz, update_at timestamp_ntz"
    ),
    "stg_userprofile": f"{_USER_FIELDS}, upload_date timestamp_ntz, loaded_at timestamp_ntz",
    "brz_inventory_cdc": f"cdc_id bigint, {_INVENTORY_KEY_FIELDS}, new_stock_level bigint, changed_at timestamp_ntz",
    "fct_inventory_history": (
        "fk_product_id bigint, fk_warehouse_id bigint, stock_level bigint, is_current boolean, "
        "start_date timestamp_ntz, end_date timestamp_ntz"
    ),
    "dim_products_history": f"pk_id bigint, {_PRODUCT_FIELDS}, base_price bigint, {_VALIDITY_FIELDS}",
    "dim_warehouses": f"warehouse_id_pk bigint, warehouse_id string, warehouse_name string, {_VALIDITY_FIELDS}",
    "dim_user_history": f"{_USER_FIELDS}, {_VALIDITY_FIELDS}",
    "alert_history": "product_name string, warehouse_name string, quantity bigint, alerted_at timestamp_ntz",
    "run_events": (
        "run_id string, job_name string, status string, error_message string, event_time timestamp_ntz"
    ),
    "product_searches": "search_id bigint, searched_at timestamp_ntz, search_text string, opened_product_id string",
}

# Tables that start empty unless present in the source directory. This library populates all but the glossary.
DERIVED_TABLES = {
    "outbox": "message_id string, recipient string, body string, payload string",
    "unsent_messages": "message_id string, payload string",
    "outbox_receipts": "message_id string, drain_no int, outcome string, status int, reason string",
    "delivery_ledger": (
        "feed string, modified_at timestamp_ntz, run_key string, "
        "records bigint, bad_records bigint, null_key_records bigint, verdict string, "
        "columns_found string, missing_columns string, unknown_columns string, "
        "rows_staged bigint, rows_closed bigint, rows_inserted bigint"
    ),
    "database_loads": (
        "feed string, modified_at timestamp_ntz, run_key string, records bigint, bad_records bigint, verdict string, "
        "rows_sent bigint, rows_closed bigint, rows_inserted bigint"
    ),
    "rejected_records": f"feed string, {_RAW_RECORD_SCHEMA}, problem string",
    "rejected_profiles": f"{_USER_FIELDS}, start_date timestamp_ntz, source string",
    "rejected_changes": SOURCE_TABLES["brz_inventory_cdc"],
    "fetched_profiles": f"{SOURCE_TABLES['stg_userprofile']}, cursor_at timestamp_ntz",
    "product_key_map": "dropped_pk_id bigint, kept_pk_id bigint",
    "product_source_history": f"{_PRODUCT_FIELDS}, base_price double, version_no int, {_VALIDITY_FIELDS}",
    "product_search_index": "product_id string, search_text string, last_updated timestamp_ntz",
    "search_conflicts": "product_id string, versions bigint, synced_at timestamp_ntz",
    "search_terms": "term string, product_id string, occurrences bigint, product_count bigint, weight double",
    "search_glossary": "word string, meaning string",
    "word_vectors": "word string, vector array<float>",
    "product_embeddings": "product_id string, product_name string, fingerprint string, embedding array<float>",
    "active_product_sketches": "warehouse_id string, week_start date, log_rows bigint, sketch binary",
    "current_stock": f"{_INVENTORY_KEY_FIELDS}, stock_level bigint, changed_at timestamp_ntz, cdc_id bigint, min_level bigint",
    "hourly_stock_activity": (
        "warehouse_id string, hour_start timestamp_ntz, changes bigint, low_changes bigint, min_level bigint"
    ),
    "shortage_alerts": f"cdc_id bigint, {_INVENTORY_KEY_FIELDS}, stock_level bigint, alerted_at timestamp_ntz, alert_no int",
    "count_checks": (
        f"{_INVENTORY_KEY_FIELDS}, last_stock_check timestamp_ntz, counted_level bigint, "
        "cdc_id bigint, log_level bigint, difference bigint"
    ),
    "waiting_counts": f"{_INVENTORY_KEY_FIELDS}, moment timestamp_ntz, level bigint",
    "recent_changes": f"{_INVENTORY_KEY_FIELDS}, moment timestamp_ntz, level bigint, cdc_id bigint",
    "failure_alerts": (
        "run_id string, job_name string, failed_at timestamp_ntz, short_run_id string, "
        "error_text string, truncated boolean, message string"
    ),
    "failure_bursts": (
        "job_name string, first_failed_at timestamp_ntz, last_failed_at timestamp_ntz, "
        "failed_runs bigint, is_current boolean"
    ),
    "watched_runs": (
        "job_name string, run_id string, started_at timestamp_ntz, deadline timestamp_ntz, state string"
    ),
}

TABLES = SOURCE_TABLES | DERIVED_TABLES
