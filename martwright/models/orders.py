"""Predict late delivery, delivery days and low reviews from historical orders.

Seller, route and season have too high a cardinality for one-hot encoding, so they are target
encoded. A lookup table provides each level's effect: the mean outcome of its training shipments
relative to the global mean. A linear model combines these effects with order-level features.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from martwright.functions.times import seconds_between, whole_days_between
from martwright.models import linear
from martwright.models.linear import clamp, log_scale
from martwright.models.quality import save_model_metrics
from martwright.operators.frames import derive, project, summarize
from martwright.operators.joins import join_lookup
from martwright.operators.medians import double_literal, compute_exact_medians
from martwright.plans.star import StarView
from martwright.reports.measures import VALID_SCORE
from martwright.session import run_concurrently
from martwright.storage import checkpoint, save

# Smoothing: shrink each effect towards 0 as if this many average shipments were also observed.
SHRINKAGE = 8

_EFFECTS_SCHEMA = "factor string, level string, total double, seen bigint"

_ORDER_SIZE_FEATURES = {
    "sellers": log_scale("count(*)"),
    "items": log_scale("sum(items)"),
    "freight": log_scale("sum(freight) / sum(items)"),
}


@dataclass(frozen=True)
class OrderModelSpec:
    """A model's label and features. ``figures`` are aggregates over an order's shipments."""

    outcome: str
    family: str
    factors: Mapping[str, str]
    figures: Mapping[str, str]

    def fit(self, shipments: DataFrame, folder: str) -> None:
        """Fit the target encodings and the linear model, and save both in ``folder``."""
        global_mean = (
            summarize(shipments, mean=f"avg(double({self.outcome}))").first().mean
        )
        centred = derive(
            shipments,
            deviation=f"double({self.outcome}) - {double_literal(global_mean)}",
        )
        map_args = ", ".join(
            f"'{name}', string({expr})" for name, expr in self.factors.items()
        )
        exploded = project(
            centred, "deviation", f"explode(map({map_args})) AS (factor, level)"
        )
        totals = summarize(
            exploded, ["factor", "level"], total="sum(deviation)", seen="count(*)"
        )
        effects = save(totals, folder, self._effects_table)
        # Use leave-one-out encoding, since target leakage would make the model overfit the effects.
        leave_one_out_expr = f"(total - deviation) / (seen - 1 + {SHRINKAGE})"
        orders = self._per_order(centred, effects, leave_one_out_expr)
        feature_cols = [
            name for name in orders.columns if name not in ("order_id", self.outcome)
        ]
        linear.fit(checkpoint(orders), feature_cols, self.outcome, self.family, folder)

    def score(self, shipments: DataFrame, folder: str) -> DataFrame:
        """Return each order with its label and the saved model's ``prediction``."""
        reader = shipments.sparkSession.read.schema(_EFFECTS_SCHEMA)
        effects = reader.parquet(f"{folder}/{self._effects_table}")
        orders = self._per_order(shipments, effects, f"total / (seen + {SHRINKAGE})")
        scored = linear.predict(orders, self.outcome, folder)
        return checkpoint(scored.select("order_id", self.outcome, "prediction"))

    @property
    def _effects_table(self) -> str:
        return f"{self.outcome}_effects"

    def _per_order(
        self, shipments: DataFrame, effects: DataFrame, effect_expr: str
    ) -> DataFrame:
        features = _ORDER_SIZE_FEATURES | self.figures
        for name, expr in self.factors.items():
            lookup = effects.where(f"factor = '{name}'").drop("factor")
            joined = join_lookup(
                derive(shipments, level=f"string({expr})"), lookup, "level", "left"
            )
            shipments = project(
                joined, *shipments.columns, f"coalesce({effect_expr}, 0) AS {name}"
            )
            features |= {
                f"mean_{name}": f"avg({name})",
                f"worst_{name}": f"max({name})",
            }
        return summarize(shipments, ["order_id", self.outcome], **features)


_ROUTE_FACTORS = {
    "seller": "seller_id",
    "route": "seller_state || ' to ' || customer_state",
    "destination": "customer_state",
    "season": "month(purchase_timestamp)",
}
_PROMISED_DAYS = (
    f"max({seconds_between('purchase_timestamp', 'estimated_timestamp')}) / 86400"
)
_PROMISED_DELIVERY_FEATURES = {
    "promised": clamp(_PROMISED_DAYS, 0, 90),
    "no_promise": f"int({_PROMISED_DAYS} IS NULL)",
}

LATE_DELIVERY = OrderModelSpec(
    "is_late", "binomial", _ROUTE_FACTORS, _PROMISED_DELIVERY_FEATURES
)
DELIVERY_DAYS = OrderModelSpec(
    "delivery_days", "gaussian", _ROUTE_FACTORS, _PROMISED_DELIVERY_FEATURES
)
LOW_REVIEW = OrderModelSpec(
    "is_low",
    "binomial",
    factors={"seller": "seller_id"},
    figures={
        "days": clamp("max(delivery_days)", 0, 90),
        "no_days": "int(max(delivery_days) IS NULL)",
        "delay": clamp("max(delivery_delay_days)", -30, 30),
        "late": "int(max(is_late))",
    },
)


def predict_late_delivery(star: StarView, cutoff: date, folder: str) -> DataFrame:
    """Train a late-delivery classifier on orders placed before ``cutoff`` and score the rest."""
    train, test = _split_train_test(_get_delivered_shipments(star), cutoff)
    LATE_DELIVERY.fit(train, folder)
    return _evaluate_predictions(
        LATE_DELIVERY.score(test, folder), "is_late", "late_probability", folder
    )


def predict_low_review(star: StarView, cutoff: date, folder: str) -> DataFrame:
    """Train a low-review (1-2 stars) classifier on orders before ``cutoff`` and score the rest."""
    shipments = _aggregate_shipments(
        star, "review_score", "is_late", "delivery_delay_days"
    )
    reviewed = derive(shipments, is_low=f"{VALID_SCORE} <= 2").where(
        "is_low IS NOT NULL"
    )
    train, test = _split_train_test(reviewed, cutoff)
    LOW_REVIEW.fit(train, folder)
    return _evaluate_predictions(
        LOW_REVIEW.score(test, folder), "is_low", "low_probability", folder
    )


def predict_delivery_days(star: StarView, cutoff: date, folder: str) -> DataFrame:
    """Predict delivery days for orders from ``cutoff`` on, with the training median as baseline."""
    train, test = _split_train_test(_get_delivered_shipments(star), cutoff)
    _, medians = run_concurrently(
        train.sparkSession,
        lambda: DELIVERY_DAYS.fit(train, folder),
        lambda: compute_exact_medians(
            train.select("order_id", "delivery_days").distinct(), ["delivery_days"]
        ),
    )
    scored = project(
        DELIVERY_DAYS.score(test, folder),
        "order_id",
        "delivery_days",
        baseline_days=double_literal(medians["delivery_days"]),
        predicted_days="greatest(prediction, 0)",
    )
    metrics = summarize(
        scored,
        mean_error="avg(abs(predicted_days - delivery_days))",
        baseline_error="avg(abs(baseline_days - delivery_days))",
    )
    save_model_metrics(
        scored.sparkSession, folder, "delivery_days", **metrics.first().asDict()
    )
    return scored


def _aggregate_shipments(star: StarView, *extra_cols: str) -> DataFrame:
    timestamp_cols = ("purchase_timestamp", "delivered_timestamp")
    group_cols = ["order_id", "seller_id", *timestamp_cols, *extra_cols]
    return summarize(
        star.select(*group_cols, "freight_value"),
        group_cols,
        items="count(*)",
        freight="double(sum(freight_value))",
        delivery_days=whole_days_between(*timestamp_cols),
    )


def _get_delivered_shipments(star: StarView) -> DataFrame:
    shipments = _aggregate_shipments(
        star, "seller_state", "customer_state", "estimated_timestamp", "is_late"
    )
    return shipments.where("delivered_timestamp IS NOT NULL")


def _split_train_test(
    shipments: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    checkpointed = checkpoint(shipments)
    before_cutoff = f"purchase_timestamp < TIMESTAMP_NTZ'{cutoff}'"
    return checkpointed.where(before_cutoff), checkpointed.where(f"NOT {before_cutoff}")


def _evaluate_predictions(
    scored: DataFrame, label_col: str, output_col: str, folder: str
) -> DataFrame:
    auc = linear.area_under_roc(scored, label_col, "prediction")
    save_model_metrics(scored.sparkSession, folder, label_col, area_under_roc=auc)
    return scored.withColumnRenamed("prediction", output_col)
