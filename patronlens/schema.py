"""Input table schemas and shared column names."""

from collections.abc import Mapping

TableSchema = Mapping[str, str]

SPEND_BY_CATEGORY = {
    "wines": "mntwines",
    "fruits": "mntfruits",
    "meat": "mntmeatproducts",
    "fish": "mntfishproducts",
    "sweets": "mntsweetproducts",
    "gold": "mntgoldprods",
}
PURCHASES_BY_CHANNEL = {
    "web": "numwebpurchases",
    "catalog": "numcatalogpurchases",
    "store": "numstorepurchases",
}
SPEND_COLUMNS = tuple(SPEND_BY_CATEGORY.values())
CHANNEL_COLUMNS = tuple(PURCHASES_BY_CHANNEL.values())
CAMPAIGN_COLUMNS = tuple(f"acceptedcmp{number}" for number in range(1, 6))

DEMOGRAPHICS_SCHEMA: TableSchema = {
    "id": "bigint",
    "year_birth": "bigint",
    "education": "string",
    "marital_status": "string",
    "market": "string",
    "income": "string",
    "kidhome": "bigint",
    "teenhome": "bigint",
    "dt_customer": "string",
}
CUSTOMER_SCHEMA: TableSchema = {
    **DEMOGRAPHICS_SCHEMA,
    **dict.fromkeys(
        (
            "recency",
            *SPEND_COLUMNS,
            *CHANNEL_COLUMNS,
            "numwebvisitsmonth",
            *CAMPAIGN_COLUMNS,
        ),
        "bigint",
    ),
}

TABLE_SCHEMAS: Mapping[str, TableSchema] = {
    "customer_profiles": CUSTOMER_SCHEMA,
    "export_lines": {"file_name": "string", "line_no": "bigint", "line_text": "string"},
    "profile_updates": {
        "update_id": "bigint",
        "changed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "is_deleted": "boolean",
        **CUSTOMER_SCHEMA,
    },
    "purchase_lines": {
        "line_id": "bigint",
        "receipt_id": "bigint",
        "customer_id": "bigint",
        "purchased_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "channel": "string",
        "category": "string",
        "amount_cents": "bigint",
    },
    "web_visits": {
        "visit_id": "bigint",
        "customer_id": "bigint",
        "visited_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "landing_path": "string",
    },
    "campaign_offers": {
        "offer_id": "bigint",
        "campaign_id": "bigint",
        "customer_id": "bigint",
        "sent_at": "timestamp_ntz",
        "accepted_at": "timestamp_ntz",
    },
    "campaigns": {
        "campaign_id": "bigint",
        "campaign_no": "int",
        "campaign_name": "string",
        "starts_on": "date",
        "ends_on": "date",
    },
}

FEATURES = (
    "income",
    "recency",
    "campaign_acceptances",
    "total_children",
    "engagement_score",
    "purchase_diversity",
    "meat_share",
    "wine_share",
    "fruit_share",
)
# Optional features that can be selected in addition to the defaults.
OTHER_FEATURES = ("total_spending", "total_purchases", "age")
Z_COLUMNS = tuple(f"z_{feature}" for feature in FEATURES)


def to_ddl(layout: TableSchema) -> str:
    """Convert a table schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in layout.items())
