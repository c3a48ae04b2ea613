"""Point-in-time join of orders to the customer's address on the purchase date."""

from pyspark.sql import DataFrame

from martwright.operators.frames import derive, project, summarize
from martwright.operators.joins import join_lookup
from martwright.plans.star import StarView
from martwright.reports.measures import REVENUE
from martwright.storage import checkpoint

_CUSTOMER_DAY_KEY = ["customer_id", "purchase_date"]
_ADDRESS_COLUMNS = ("version_no", "customer_city", "customer_state", "customer_zip")


def address_at_purchase(star: StarView, history: DataFrame) -> DataFrame:
    """Join each order to its version in ``history`` and flag state mismatches with the dimension.

    An address change takes effect on its ``valid_from`` date, and orders that predate the history
    use the first version. The range join uses distinct (customer, date) pairs instead of orders and
    skips later versions superseded on the same day. This bounds each side of the join by the number
    of days, even for a heavily skewed customer.
    """
    order_columns = ["order_id", *_CUSTOMER_DAY_KEY, "customer_state"]
    orders = checkpoint(
        summarize(
            star.select(*order_columns, "total_revenue"),
            order_columns,
            total_revenue=REVENUE,
        )
    )
    effective_versions = history.where(
        "version_no = 1 OR valid_to IS DISTINCT FROM valid_from"
    )
    valid_at_purchase = """(version_no = 1 OR valid_from <= purchase_date)
        AND (is_current OR purchase_date < valid_to)"""
    daily_addresses = (
        orders.select(_CUSTOMER_DAY_KEY)
        .distinct()
        .join(effective_versions, "customer_id")
        .where(valid_at_purchase)
    )
    orders_with_first_state = derive(orders, first_state="customer_state").drop(
        "customer_state"
    )
    return project(
        join_lookup(orders_with_first_state, daily_addresses, _CUSTOMER_DAY_KEY),
        "order_id",
        *_CUSTOMER_DAY_KEY,
        "total_revenue",
        *_ADDRESS_COLUMNS,
        before_history="purchase_date < valid_from",
        state_differs="customer_state != first_state",
    )
