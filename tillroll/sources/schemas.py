"""Schemas for all input tables and lookup files."""

Columns = dict[str, str]

_AUDIT_COLUMNS = {"created_at": "timestamp_ntz", "updated_at": "timestamp_ntz"}

TABLES: dict[str, Columns] = {
    "raw_transactions": {
        "id": "string",
        "user_id": "string",
        "receipt_id": "string",
        "store_name": "string",
        "item_name": "string",
        "item_price": "double",
        "quantity": "int",
        "unit_price": "double",
        "normalized_name": "string",
        "normalized_brand": "string",
        "is_premium": "boolean",
        "is_discount": "boolean",
        "is_deposit": "boolean",
        "granular_category": "string",
        "category": "string",
        "health_score": "double",
        "unit_of_measure": "string",
        "weight_or_volume": "double",
        "price_per_unit_measure": "double",
        "date": "date",
        **_AUDIT_COLUMNS,
    },
    "raw_receipts": {
        "id": "string",
        "user_id": "string",
        "store_name": "string",
        "receipt_date": "date",
        "receipt_time": "string",
        "total_amount": "double",
        "payment_method": "string",
        "total_savings": "double",
        "store_branch": "string",
        "status": "string",
        "source": "string",
        "image_url": "string",
        **_AUDIT_COLUMNS,
    },
    "raw_users": {
        "id": "string",
        "firebase_uid": "string",
        "email": "string",
        **_AUDIT_COLUMNS,
    },
    "raw_user_profiles": {
        "id": "string",
        "user_id": "string",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        **_AUDIT_COLUMNS,
        "age_range": "string",
        "household_size": "int",
    },
    "product_pages": {
        "crawl_id": "bigint",
        "page_no": "int",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    "map_responses": {
        "response_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    "brand_vectors": {"brand_text": "string", "embedding": "array<float>"},
    "store_lookup": {
        "store_name": "string",
        "retailer_group": "string",
        "store_type": "string",
        "is_discounter": "boolean",
    },
    "category_hierarchy": {
        "granular_category": "string",
        "parent_category": "string",
        "group_name": "string",
    },
    "brand_master": {
        "master_brand": "string",
        "manufacturer": "string",
        "retailer_owner": "string",
        "is_private_label": "boolean",
        "embedding_string": "string",
        "embedding": "array<float>",
    },
    "brand_aliases": {
        "master_brand": "string",
        "alias_string": "string",
        "embedding": "array<float>",
    },
    "lookup_lines": {"file_name": "string", "line_no": "int", "line_text": "string"},
}

# Profile attributes used only for panel weighting; they are not ingested into the raw layer.
WEIGHTING_COLUMNS = ("age_range", "household_size")

# Each lookup is stored in a file named "<lookup>.csv".
LOOKUPS: dict[str, Columns] = {
    "holidays": {
        "holiday_date": "date",
        "holiday_name": "string",
        "holiday_name_nl": "string",
        "holiday_name_fr": "string",
    },
    "brand_ignore": {"ignored_brand": "string"},
    "brand_categories": {"master_brand": "string", "granular_category": "string"},
    "product_categories": {
        "normalized_name": "string",
        "granular_category": "string",
        "confirmed_by": "string",
    },
    "subscriptions": {
        "client_name": "string",
        "categories": "string",
        "stores": "string",
        "year_months": "string",
    },
    "census": {
        "gender": "string",
        "age_range": "string",
        "household_size": "int",
        "population": "bigint",
    },
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns declared in its schema."""


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def get_required_columns(table: str) -> list[str]:
    """Return the columns that an input table must have."""
    return [name for name in TABLES[table] if name not in WEIGHTING_COLUMNS]
