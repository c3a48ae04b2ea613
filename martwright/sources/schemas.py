"""Schemas, business keys and file name patterns for the nine raw sources."""

from dataclasses import dataclass

from pyspark.sql.types import StructType

# Ingestion metadata: the record's position in its export (lowest is first) and its arrival date.
ARRIVAL_SCHEMA = "record_no bigint, export_date date"
ARRIVAL_COLUMNS = ("record_no", "export_date")

ITEM_KEY = ("order_id", "order_item_id")


@dataclass(frozen=True)
class Source:
    """Definition of a raw source. ``optional`` columns may be missing from its CSV header."""

    name: str
    columns: str
    key: tuple[str, ...]
    csv_pattern: str
    optional: tuple[str, ...] = ()
    has_arrival: bool = True

    @property
    def ddl(self) -> str:
        """The full schema as a Spark DDL string, including any arrival columns."""
        return f"{self.columns}, {ARRIVAL_SCHEMA}" if self.has_arrival else self.columns

    @property
    def schema(self) -> StructType:
        """The full schema as a ``StructType``."""
        return StructType.fromDDL(self.ddl)


_ALL_SOURCES = (
    Source(
        "orders",
        """order_id string, customer_id string, order_status string,
        order_purchase_timestamp string, order_approved_at string,
        order_delivered_carrier_date string, order_delivered_customer_date string,
        order_estimated_delivery_date string""",
        key=("order_id",),
        csv_pattern="*_orders_dataset.csv",
    ),
    Source(
        "order_items",
        """order_id string, order_item_id bigint, product_id string, seller_id string,
        shipping_limit_date string, price decimal(12,2), freight_value decimal(12,2)""",
        key=ITEM_KEY,
        csv_pattern="*_order_items_dataset.csv",
        optional=("shipping_limit_date",),
    ),
    Source(
        "payments",
        """order_id string, payment_sequential int, payment_type string,
        payment_installments int, payment_value decimal(12,2)""",
        key=("order_id", "payment_sequential"),
        csv_pattern="*_payments_dataset.csv",
    ),
    Source(
        "reviews",
        """review_id string, order_id string, review_score int, review_comment_message string,
        review_creation_date string""",
        key=("review_id", "order_id"),
        csv_pattern="*_reviews_dataset.csv",
        optional=("review_comment_message",),
    ),
    Source(
        "customers",
        """customer_id string, customer_unique_id string, customer_zip_code_prefix string,
        customer_city string, customer_state string""",
        key=("customer_id",),
        csv_pattern="*_customers_dataset.csv",
        optional=("customer_unique_id",),
    ),
    Source(
        "products",
        """product_id string, product_category_name string, product_weight_g double,
        product_length_cm double, product_height_cm double, product_width_cm double""",
        key=("product_id",),
        csv_pattern="*_products_dataset.csv",
    ),
    Source(
        "sellers",
        "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string",
        key=("seller_id",),
        csv_pattern="*_sellers_dataset.csv",
    ),
    Source(
        "geolocation",
        """geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double,
        geolocation_city string, geolocation_state string""",
        key=(),
        csv_pattern="*_geolocation_dataset.csv",
        has_arrival=False,
    ),
    Source(
        "category_translation",
        "product_category_name string, product_category_name_english string",
        key=("product_category_name",),
        csv_pattern="*category_name_translation.csv",
        has_arrival=False,
    ),
)

SOURCES = {source.name: source for source in _ALL_SOURCES}

# The warehouse is built from every source except geolocation.
WAREHOUSE_SOURCES = tuple(name for name in SOURCES if name != "geolocation")
