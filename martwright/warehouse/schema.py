"""Warehouse table specs. ``record_no`` traces a row back to its source record."""

from martwright.sources.schemas import ITEM_KEY
from martwright.sources.tables import (
    InsertOnlyTable,
    UpsertTable,
    OverwriteTable,
    TableSpec,
)

DIM_DATE = TableSpec(
    "dim_date",
    InsertOnlyTable,
    """date_key int, full_date date, year int, month int, month_name string, quarter int,
    week_of_year int, day_of_month int, day_of_week int, weekday_name string, is_weekend boolean""",
    key=("date_key",),
)
DIM_CUSTOMERS = TableSpec(
    "dim_customers",
    InsertOnlyTable,
    """customer_key bigint, customer_id string, customer_city string, customer_state string,
    customer_zip string, record_no bigint""",
    key=("customer_id",),
    surrogate="customer_key",
)
DIM_PRODUCTS = TableSpec(
    "dim_products",
    InsertOnlyTable,
    """product_key bigint, product_id string, product_category string, product_weight_g double,
    product_length_cm double, product_height_cm double, product_width_cm double,
    product_volume_cm3 double, record_no bigint""",
    key=("product_id",),
    surrogate="product_key",
)
DIM_SELLERS = TableSpec(
    "dim_sellers",
    InsertOnlyTable,
    """seller_key bigint, seller_id string, seller_city string, seller_state string,
    seller_zip string, record_no bigint""",
    key=("seller_id",),
    surrogate="seller_key",
)
FACT_ORDERS = TableSpec(
    "fact_orders",
    InsertOnlyTable,
    """order_item_key bigint, order_id string, order_item_id bigint, customer_key bigint,
    product_key bigint, seller_key bigint, date_key int, order_status string, payment_type string,
    payment_installments int, price decimal(12,2), freight_value decimal(12,2),
    total_revenue decimal(13,2), payment_value decimal(12,2), review_score int,
    delivery_days double, delivery_delay_days int, is_late boolean,
    purchase_timestamp timestamp_ntz, delivered_timestamp timestamp_ntz,
    estimated_timestamp timestamp_ntz, month_key int""",
    key=ITEM_KEY,
    surrogate="order_item_key",
    partition_by=("month_key",),
)

GOLD_MONTHLY_REVENUE = TableSpec(
    "gold_monthly_revenue",
    OverwriteTable,
    """year int, month int, month_name string, total_revenue decimal(18,2), total_orders bigint,
    total_items bigint, avg_order_value double, avg_review_score double, late_deliveries bigint,
    on_time_rate double""",
    key=("year", "month"),
    partition_by=("year", "month"),
)
GOLD_CATEGORY_PERFORMANCE = TableSpec(
    "gold_category_performance",
    OverwriteTable,
    """product_category string, total_revenue decimal(18,2), total_orders bigint,
    avg_order_value double, avg_review_score double, avg_delivery_days double, late_rate double,
    total_sellers bigint""",
    key=("product_category",),
)
GOLD_SELLER_PERFORMANCE = TableSpec(
    "gold_seller_performance",
    OverwriteTable,
    """seller_id string, seller_state string, seller_city string, total_revenue decimal(18,2),
    total_orders bigint, avg_review_score double, avg_delivery_days double, late_rate double,
    top_category string""",
    key=("seller_id",),
)
GOLD_CUSTOMER_SEGMENTS = TableSpec(
    "gold_customer_segments",
    OverwriteTable,
    """customer_id string, customer_state string, customer_city string, recency_days int,
    frequency bigint, monetary decimal(18,2), recency_score int, frequency_score int,
    monetary_score int, rfm_score int, customer_segment string, last_order_date date""",
    key=("customer_id",),
)

CURRENT_ORDERS = TableSpec(
    "current_orders",
    UpsertTable,
    """order_id string, customer_id string, order_status string, purchase_timestamp timestamp_ntz,
    delivered_timestamp timestamp_ntz, estimated_timestamp timestamp_ntz, record_no bigint,
    export_date date""",
    key=("order_id",),
)
ADDRESS_HISTORY = TableSpec(
    "customer_address_history",
    OverwriteTable,
    """customer_id string, version_no int, customer_city string, customer_state string,
    customer_zip string, valid_from date, valid_to date, is_current boolean""",
    key=("customer_id", "version_no"),
)

ENTITY_DIMENSIONS = {
    "customer": DIM_CUSTOMERS,
    "product": DIM_PRODUCTS,
    "seller": DIM_SELLERS,
}

# Dimensions keyed by the prefix of their foreign key column in the fact table.
DIMENSIONS = ENTITY_DIMENSIONS | {"date": DIM_DATE}

# Reading in this order ensures dimensions are at least as fresh as the facts, even during a load.
STAR_TABLES = (FACT_ORDERS, *DIMENSIONS.values())
GOLD_TABLES = (
    GOLD_MONTHLY_REVENUE,
    GOLD_CATEGORY_PERFORMANCE,
    GOLD_SELLER_PERFORMANCE,
    GOLD_CUSTOMER_SEGMENTS,
)
TRACKING_TABLES = (CURRENT_ORDERS, ADDRESS_HISTORY)

# Used internally by the jobs and hidden from the analyst-facing star schema.
INTERNAL_COLUMNS = ("record_no", "load_no", "month_key", "estimated_timestamp")
