"""The star view: fact rows denormalized with customer, product, seller and calendar attributes."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.frames import derive
from martwright.operators.ids import unpack_ids
from martwright.operators.medians import impute_medians
from martwright.operators.picks import first_per_key
from martwright.plans import lines
from martwright.plans.calendar import (
    DEFAULT_YEARS,
    Years,
    date_dimension_columns,
    get_session_years,
)
from martwright.plans.combinations import (
    delivery_range_aggs,
    item_weight_agg,
    impute_delivery_days,
)
from martwright.plans.dimensions import (
    PRODUCT_MEASURES,
    clean_address_exprs,
    format_product_attributes,
    compute_product_medians,
)
from martwright.plans.orders import PAYMENT_COLUMNS
from martwright.sources.exports import Exports
from martwright.sources.schemas import ITEM_KEY
from martwright.storage import checkpoint

STAR_COLUMNS = (
    "order_item_key",
    "order_id",
    "order_item_id",
    "order_status",
    "payment_type",
    "payment_installments",
    "price",
    "freight_value",
    "total_revenue",
    "payment_value",
    "review_score",
    "delivery_days",
    "delivery_delay_days",
    "is_late",
    "purchase_timestamp",
    "delivered_timestamp",
    "customer_id",
    "customer_city",
    "customer_state",
    "product_id",
    "product_category",
    "product_weight_g",
    "product_volume_cm3",
    "seller_id",
    "seller_city",
    "seller_state",
    "purchase_date",
    "purchase_year",
    "purchase_month",
    "month_name",
    "purchase_quarter",
    "purchase_weekday",
    "is_weekend",
)

# The non-key attributes that each dimension can add to an order line.
DIMENSION_ATTRIBUTES = {
    "customer": ("customer_city", "customer_state", "customer_zip"),
    "product": ("product_category", *PRODUCT_MEASURES),
    "seller": ("seller_city", "seller_state", "seller_zip"),
}

# Maps the star view's calendar columns to their names in the date dimension.
CALENDAR_COLUMNS = {
    "purchase_date": "full_date",
    "purchase_year": "year",
    "purchase_month": "month",
    "month_name": "month_name",
    "purchase_quarter": "quarter",
    "purchase_weekday": "weekday_name",
    "is_weekend": "is_weekend",
}


class StarView(Protocol):
    """Source of order lines for reports: a DataFrame, the raw exports or a stored warehouse.

    Spark cannot know that a dimension join preserves every fact row, so it never eliminates an
    unused join. Reports therefore select their columns up front and get only the joins they need.
    """

    def select(self, *columns: str) -> DataFrame:
        """Return one row per fact, with the given star view columns."""


class ExportStar:
    """A star view computed directly from raw exports, without a stored warehouse."""

    def __init__(self, exports: Exports, years: Years = DEFAULT_YEARS):
        self.exports = exports
        self._packed = exports.packed()
        self.years = years

    def select(self, *columns: str) -> DataFrame:
        """Select star view columns. Only median-imputed columns trigger a Spark job eagerly."""
        requested = set(columns)
        weight_agg = item_weight_agg() if "delivery_days" in requested else {}
        df = lines.get_first_order_lines(
            self._items(requested), self._orders(requested), **weight_agg
        )
        if "delivery_days" in requested:
            required_columns = {
                *requested,
                *ITEM_KEY,
                "purchase_date",
                *weight_agg,
                *delivery_range_aggs(),
            }
            pruned = df.selectExpr(
                *(name for name in df.columns if name in required_columns)
            )
            df = impute_delivery_days(self._packed, checkpoint(pruned))
        df = df.where(self.years.contain("purchase_date"))
        if "order_item_key" in requested:
            # Sort within partitions so that the generated keys are stable across task retries.
            df = df.sortWithinPartitions(*ITEM_KEY)
            df = derive(df, order_item_key="monotonically_increasing_id() + 1")
        return unpack_ids(df).selectExpr(*columns)

    def _items(self, requested: set[str]) -> DataFrame:
        products = self._lookup("product", requested)
        sellers = self._lookup("seller", requested)
        return lines.filter_matched_items(
            self._packed["order_items"], products, sellers
        )

    def _orders(self, requested: set[str]) -> DataFrame:
        customers = self._lookup("customer", requested)
        delivery_aggs = delivery_range_aggs() if "delivery_days" in requested else {}
        orders = lines.get_delivered_orders(
            self._packed["orders"], customers, **delivery_aggs
        )
        if "review_score" in requested:
            orders = lines.with_latest_review(orders, self._packed["reviews"])
        if requested.intersection(PAYMENT_COLUMNS):
            orders = lines.with_largest_payment(orders, self._packed["payments"])
        date_exprs = date_dimension_columns("purchase_date")
        calendar_exprs = {
            name: date_exprs[field] for name, field in CALENDAR_COLUMNS.items()
        }
        return derive(lines.conform_to_fact_schema(orders), **calendar_exprs)

    def _lookup(self, entity: str, requested: set[str]) -> DataFrame:
        attributes = [
            name for name in DIMENSION_ATTRIBUTES[entity] if name in requested
        ]
        needs_weights = "delivery_days" in requested
        count_agg = lines.record_count_agg(entity) if needs_weights else {}
        if not attributes:
            return (lines.counted_ids if needs_weights else lines.known_ids)(
                self._packed, entity
            )
        deduplicated = first_per_key(
            self._packed[f"{entity}s"], f"{entity}_id", **count_agg
        )
        if entity != "product":
            cleaned = derive(deduplicated, **clean_address_exprs(entity))
        else:
            cleaned = format_product_attributes(
                deduplicated, self._packed["category_translation"]
            )
            if requested.intersection(PRODUCT_MEASURES):
                cleaned = impute_medians(cleaned, compute_product_medians(deduplicated))
        return cleaned.selectExpr(f"{entity}_id", *attributes, *count_agg)


def build_star_view(spark: SparkSession, source_dir: str) -> ExportStar:
    """Build the star view from a directory of Parquet exports, for the session's calendar years."""
    return ExportStar(Exports.from_parquet(spark, source_dir), get_session_years(spark))
