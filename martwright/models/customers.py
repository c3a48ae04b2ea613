"""Repeat-purchase prediction and customer clustering."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame

from martwright.models import linear
from martwright.models.linear import log_scale
from martwright.models.quality import save_model_metrics
from martwright.operators.frames import derive, project, summarize
from martwright.plans.star import StarView
from martwright.reports.segments import RFM_MEASURES, rfm_metrics
from martwright.storage import checkpoint

_BEHAVIOUR_FEATURES = {
    "log_frequency": log_scale("frequency"),
    "log_recent_orders": log_scale("recent_orders"),
    "log_recency": log_scale("recency_days"),
    "log_tenure": log_scale("tenure_days"),
    "recency_years": "recency_days / 365",
}

_RFM_FEATURES = {
    "recency": "double(recency_days)",
    "log_frequency": "ln(frequency)",
    "log_monetary": "log1p(greatest(monetary, 0))",
}


def predict_repeat_purchase(
    star: StarView, cutoff: date, folder: str, months: int = 6
) -> DataFrame:
    """Return the repeat-purchase probability and label for each customer seen before ``cutoff``.

    The model is trained on an earlier snapshot: features are computed as of ``months`` before the
    cutoff, and the label is whether the customer ordered again between then and the cutoff.
    """
    orders = checkpoint(
        star.select("customer_id", "order_id", "purchase_date").distinct()
    )
    cutoff_expr = f"DATE'{cutoff}'"
    history = orders.where(f"purchase_date < {cutoff_expr}")
    train = checkpoint(
        _build_customer_features(
            history, f"add_months({cutoff_expr}, -{months})", months
        )
    )
    linear.fit(train, list(_BEHAVIOUR_FEATURES), "bought_again", "binomial", folder)

    predictions = linear.predict(
        _build_customer_features(orders, cutoff_expr, months), "bought_again", folder
    )
    output_cols = ("customer_id", "recency_days", "frequency", "bought_again")
    scored = checkpoint(
        project(predictions, *output_cols, repeat_probability="prediction")
    )
    auc = linear.area_under_roc(scored, "bought_again", "repeat_probability")
    save_model_metrics(scored.sparkSession, folder, "bought_again", area_under_roc=auc)
    return scored


def cluster_customers(star: StarView, folder: str, n_clusters: int = 5) -> DataFrame:
    """Cluster customers with k-means on scaled recency, frequency and spend, and save the model."""
    features = derive(rfm_metrics(star), **_RFM_FEATURES)
    if features.isEmpty():
        return project(features, "customer_id", *RFM_MEASURES, cluster_id="1")
    stages = [
        VectorAssembler(inputCols=list(_RFM_FEATURES), outputCol="point"),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        # The default block solver fails on a partition with only one or two points.
        KMeans(k=n_clusters, seed=1, maxIter=100, tol=0.01, solver="row"),
    ]
    model = Pipeline(stages=stages).fit(features)
    model.write().overwrite().save(f"{folder}/customer_cluster_model")
    summary = model.stages[-1].summary
    mean_squared_distance = summary.trainingCost / sum(summary.clusterSizes)
    save_model_metrics(
        features.sparkSession,
        folder,
        "customer_cluster",
        mean_squared_distance=mean_squared_distance,
    )
    predictions = model.transform(features)
    return project(
        predictions, "customer_id", *RFM_MEASURES, cluster_id="prediction + 1"
    )


def _build_customer_features(orders: DataFrame, as_of: str, months: int) -> DataFrame:
    """Build customer features from orders before ``as_of``, and the label from subsequent ones."""
    is_historical = f"purchase_date < {as_of}"
    customers = summarize(
        orders,
        "customer_id",
        frequency=f"count_if({is_historical})",
        recent_orders=f"count_if({is_historical} AND purchase_date >= add_months({as_of}, -{months}))",
        recency_days=f"datediff({as_of}, max(purchase_date) FILTER (WHERE {is_historical}))",
        tenure_days=f"datediff({as_of}, min(purchase_date))",
        bought_again=f"max(purchase_date) >= {as_of}",
    )
    return derive(customers.where("frequency > 0"), **_BEHAVIOUR_FEATURES)
