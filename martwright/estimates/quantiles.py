"""Approximate percentiles and customer segmentation by approximate quintiles."""

from pyspark.sql import DataFrame

from martwright.functions.times import whole_days_between
from martwright.operators.frames import derive, project, summarize
from martwright.plans.star import StarView
from martwright.reports.sales import ALL
from martwright.reports.segments import (
    RFM_MEASURES,
    RFM_SCORES,
    SCORE_BINS,
    rfm_metrics,
    with_segment,
)

# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def estimate_category_percentiles(star: StarView) -> DataFrame:
    """Estimate p50/p90/p99 revenue, freight and actual delivery days, per category and overall."""
    timestamp_cols = ("purchase_timestamp", "delivered_timestamp")
    measures = {
        "total_revenue": "total_revenue",
        "freight_value": "freight_value",
        "delivery_days": whole_days_between(*timestamp_cols),
    }
    stack_args = ", ".join(
        f"'{name}', double({value})" for name, value in measures.items()
    )
    unpivoted = project(
        star.select(
            "product_category", "total_revenue", "freight_value", *timestamp_cols
        ),
        "product_category",
        f"stack({len(measures)}, {stack_args}) AS (measure, value)",
    ).where("value IS NOT NULL")
    percentiles = summarize(
        derive(
            unpivoted, product_category=f"explode(array(product_category, '{ALL}'))"
        ),
        ["product_category", "measure"],
        value_count="count(*)",
        cuts=f"percentile_approx(value, array(0.5, 0.9, 0.99), {PERCENTILE_ACCURACY})",
    )
    return derive(percentiles, p50="cuts[0]", p90="cuts[1]", p99="cuts[2]").drop("cuts")


def estimate_customer_segments(star: StarView) -> DataFrame:
    """Assign RFM scores and segments without a global sort; ties get the same score."""
    metrics = rfm_metrics(star)
    fractions = ", ".join(str(step / SCORE_BINS) for step in range(1, SCORE_BINS))
    percentile_exprs = (
        f"percentile_approx(double({measure}), array({fractions}), {PERCENTILE_ACCURACY}) AS {measure}"
        for measure in RFM_MEASURES
    )
    boundaries = summarize(
        metrics, cuts=f"struct({', '.join(percentile_exprs)})"
    ).scalar()
    bin_exprs = (
        f"1 + size(filter(cuts.{measure}, cut -> cut < double({measure})))"
        for measure in RFM_MEASURES
    )
    scored = with_segment(metrics.withColumn("cuts", boundaries), *bin_exprs)
    return scored.selectExpr("customer_id", *RFM_MEASURES, *RFM_SCORES)
