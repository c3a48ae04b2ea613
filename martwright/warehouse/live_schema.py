"""Table specs for the streaming jobs. Each table is written by exactly one stream."""

from dataclasses import replace

from martwright.sources.schemas import ITEM_KEY
from martwright.sources.tables import UpsertTable, OverwriteTable, TableSpec
from martwright.warehouse.schema import (
    CURRENT_ORDERS,
    DIM_CUSTOMERS,
    GOLD_MONTHLY_REVENUE,
)

LIVE_FACTS = TableSpec(
    "live_fact_orders",
    UpsertTable,
    """order_id string, order_item_id bigint, record_no bigint, customer_key bigint,
    product_key bigint, seller_key bigint, date_key int, payment_type string,
    payment_installments int, price decimal(12,2), freight_value decimal(12,2),
    total_revenue decimal(13,2), payment_value decimal(12,2), review_score int, delivery_days int,
    delivery_delay_days int, is_late boolean, purchase_timestamp timestamp_ntz,
    delivered_timestamp timestamp_ntz, estimated_timestamp timestamp_ntz, month_key int""",
    key=ITEM_KEY,
    partition_by=("month_key",),
)

MONTHLY_REVENUE_LINES = TableSpec(
    "live_monthly_revenue_lines",
    UpsertTable,
    """order_id string, order_item_id bigint, record_no bigint, total_revenue decimal(13,2),
    month_key int""",
    key=ITEM_KEY,
    partition_by=("month_key",),
)
LIVE_MONTHLY_REVENUE = TableSpec(
    "live_gold_monthly_revenue",
    OverwriteTable,
    f"{GOLD_MONTHLY_REVENUE.schema}, total_stars bigint",
    key=GOLD_MONTHLY_REVENUE.key,
)

LIVE_CUSTOMERS = replace(DIM_CUSTOMERS, name="live_dim_customers", kind=UpsertTable)

RFM_ORDERS = TableSpec(
    "live_customer_rfm_orders",
    UpsertTable,
    """order_id string, record_no bigint, customer_id string, purchase_date date,
    revenue decimal(18,2), counts boolean""",
    key=("order_id",),
)
# A copy of the same orders, keyed for lookups by customer.
RFM_ORDERS_BY_CUSTOMER = replace(
    RFM_ORDERS,
    name="live_customer_rfm_orders_by_customer",
    key=("customer_id", "order_id"),
)
CUSTOMER_TOTALS = TableSpec(
    "live_customer_rfm",
    UpsertTable,
    "customer_id string, last_order_date date, frequency bigint, monetary decimal(18,2)",
    key=("customer_id",),
)

HOURLY_ORDERS = TableSpec(
    "live_hourly_orders",
    UpsertTable,
    "hour_start timestamp_ntz, order_count bigint, delivered_count bigint, canceled_count bigint",
    key=("hour_start",),
)

PAYMENT_MATCHES = TableSpec(
    "live_payment_matches",
    UpsertTable,
    """order_id string, match_status string, order_status string, payment_type string,
    payment_installments int, payment_value decimal(12,2), payment_count bigint""",
    key=("order_id",),
)

ORDER_STATES = replace(CURRENT_ORDERS, name="live_order_states")
OPEN_ORDERS = TableSpec(
    "live_open_orders",
    OverwriteTable,
    """order_id string, customer_id string, order_status string, estimated_date date,
    days_overdue int, is_overdue boolean""",
    key=("order_id",),
    partition_by=("is_overdue",),
)
FEED_CLOCK = TableSpec("live_order_feed_clock", OverwriteTable, "today date", key=())

# State tables are internal to the streams; only ``LIVE_TABLES`` are exposed as SQL views.
STREAM_STATE_TABLES = (
    MONTHLY_REVENUE_LINES,
    RFM_ORDERS,
    RFM_ORDERS_BY_CUSTOMER,
    ORDER_STATES,
    FEED_CLOCK,
)
LIVE_TABLES = (
    LIVE_FACTS,
    LIVE_MONTHLY_REVENUE,
    LIVE_CUSTOMERS,
    CUSTOMER_TOTALS,
    HOURLY_ORDERS,
    PAYMENT_MATCHES,
    OPEN_ORDERS,
)
