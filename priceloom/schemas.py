"""Input table schemas and key column definitions."""

FETCH_KEY = ("run_id", "account_id")
SCAN_KEY = (*FETCH_KEY, "feed")
PAGE_KEY = (*SCAN_KEY, "page_no")
BATCH_KEY = (*FETCH_KEY, "batch_no")
RECORD_KEY = (*FETCH_KEY, "seq")
PRODUCT_KEY = (*FETCH_KEY, "product_id")
OFFER_KEY = (*PRODUCT_KEY, "offer_id")

LISTING_KEY = ("api_id", "product_id")
LISTING_DAY_KEY = (*LISTING_KEY, "date")
CAMPAIGN_DAY_KEY = ("api_id", "date")

PRICE_COLUMNS = ("price", "old_price", "vat")
FEE_COLUMNS = ("sales_percent", "fbo_fulfillment_amount", "equering_cost")
VALUE_COLUMNS = ("offer_id", *PRICE_COLUMNS, "recommended_price", *FEE_COLUMNS)
SNAPSHOT_COLUMNS = ("product_id", *VALUE_COLUMNS, "api_id", "shop_id", "date")

SNAPSHOT_SCHEMA = (
    "product_id BIGINT, offer_id STRING, price DOUBLE, old_price DOUBLE, vat DOUBLE, "
    "recommended_price DOUBLE, sales_percent DOUBLE, fbo_fulfillment_amount DOUBLE, "
    "equering_cost DOUBLE, api_id STRING, shop_id INT, date DATE"
)

# All feed record fields and their types. Each feed populates a subset and leaves the rest null.
RECORD_FIELDS = {
    "status": "STRING",
    "shop_sku": "STRING",
    "market_sku": "BIGINT",
    "price": "STRUCT<value: DOUBLE, discount_base: DOUBLE, vat: INT>",
    "price_suggestion": "ARRAY<STRUCT<type: STRING, price: DOUBLE>>",
    "tariffs": "ARRAY<STRUCT<type: STRING, percent: DOUBLE, amount: DOUBLE>>",
}

# Maps the key columns of a feed record to their snapshot column names.
KEY_COLUMN_RENAMES = {"market_sku": "product_id", "shop_sku": "offer_id"}


def _build_record_schema(*fields: str) -> str:
    fields_ddl = ", ".join(f"{name} {RECORD_FIELDS[name]}" for name in fields)
    return f"run_id STRING, account_id BIGINT, seq BIGINT, fetched_at TIMESTAMP_NTZ, {fields_ddl}"


TABLE_SCHEMAS = {
    "account_list": "id BIGINT, client_id BIGINT, status_1 STRING",
    "account_service_data": "account_id BIGINT, attribute_id INT, attribute_value STRING",
    "refresh_requests": "request_id BIGINT, received_at TIMESTAMP_NTZ, body STRING",
    "refresh_runs": (
        "run_id STRING, run_ts TIMESTAMP_NTZ, request_id BIGINT, landed_at TIMESTAMP_NTZ"
    ),
    "api_pages": (
        "run_id STRING, account_id BIGINT, feed STRING, page_no BIGINT, page_token STRING, "
        "fetched_at TIMESTAMP_NTZ, http_status INT, body STRING, transport_error STRING"
    ),
    "catalog_entries": _build_record_schema("status", "shop_sku", "market_sku"),
    "price_records": _build_record_schema("market_sku", "price"),
    "suggestion_records": _build_record_schema("market_sku", "price_suggestion"),
    "tariff_records": _build_record_schema("shop_sku", "market_sku", "tariffs"),
    "price_history": f"row_id BIGINT, {SNAPSHOT_SCHEMA}",
}

# Schema of responses written by the fetchers. ``next_cursor`` is null unless the scan continues.
RESPONSES_SCHEMA = f"{TABLE_SCHEMAS['api_pages']}, next_cursor STRING"
