"""Schemas of the input tables. The first column of each table is its ID."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(28, 2)

# Account tiers, from highest to lowest.
ACCOUNT_TIERS = ("Gold", "Silver", "Bronze")

# Return reasons tracked separately in reports and features.
QUALITY_ISSUE = "quality issue"
SIZE_ISSUE = "size issue"
DAMAGED = "damaged"


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_LISTING_COLUMNS = {
    "listing_id": TEXT,
    "seller_id": TEXT,
    "product_name": TEXT,
    "category": TEXT,
    "listed_price": MONEY,
    "competitor_price": MONEY,
}

SCHEMAS = {
    "sellers": _build_schema(
        seller_id=TEXT,
        seller_name=TEXT,
        category=TEXT,
        city=TEXT,
        join_date=DateType(),
        account_tier=TEXT,
        is_active=IntegerType(),
    ),
    "seller_orders": _build_schema(
        order_id=TEXT,
        seller_id=TEXT,
        order_date=DateType(),
        gmv=MONEY,
        num_items=IntegerType(),
        category=TEXT,
        recorded_at=TimestampNTZType(),
    ),
    "order_returns": _build_schema(
        return_id=TEXT,
        order_id=TEXT,
        seller_id=TEXT,
        return_date=DateType(),
        return_reason=TEXT,
        recorded_at=TimestampNTZType(),
    ),
    "product_listings": _build_schema(**_LISTING_COLUMNS),
    "listing_changes": _build_schema(
        change_id=LongType(),
        changed_at=TimestampNTZType(),
        change_type=TEXT,
        **_LISTING_COLUMNS,
    ),
    "csv_lines": _build_schema(
        line_id=LongType(), table_name=TEXT, file_name=TEXT, line_text=TEXT
    ),
    "dashboard_filters": _build_schema(
        filter_id=LongType(), categories=ArrayType(TEXT), risk_tiers=ArrayType(TEXT)
    ),
}

# The four tables delivered as CSV feeds, which omit the `recorded_at` timestamp.
FEED_SCHEMAS = {
    name: StructType([field for field in SCHEMAS[name] if field.name != "recorded_at"])
    for name in ("sellers", "seller_orders", "order_returns", "product_listings")
}
