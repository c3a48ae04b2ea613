"""Train, save and evaluate generalised linear models."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from martwright.functions.numbers import safe_divide
from martwright.operators.frames import derive, project, union_by_name, summarize

_PRIOR_WEIGHT = 0.01
_SCORE_BINS = 10_000


def clamp(expr: str, low: int, high: int) -> str:
    """Clamp a feature to ``[low, high]`` to limit the impact of outliers; null becomes ``low``."""
    return f"double(least(greatest({expr}, {low}), {high}))"


def log_scale(expr: str) -> str:
    """Log-transform a count or amount, treating null and negative values as 0."""
    return f"log1p({clamp(expr, 0, 10**12)})"


def fit(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, family: str, folder: str
) -> None:
    """Fit a 'binomial' or 'gaussian' model and save it to ``<folder>/<label_col>_model``."""
    train = project(df, *feature_cols, label=f"double({label_col})", weight="1D")
    # Two low-weight pseudo-observations keep the fit defined for single-class or empty input.
    prior = project(
        df.sparkSession.range(0, 2, 1, 1),
        **dict.fromkeys(feature_cols, "0D"),
        label="double(id)",
        weight=f"{_PRIOR_WEIGHT}D",
    )
    stages = [
        VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
        GeneralizedLinearRegression(
            family=family, weightCol="weight", regParam=1e-4, tol=1e-3
        ),
    ]
    model = Pipeline(stages=stages).fit(union_by_name([train, prior]))
    model.write().overwrite().save(f"{folder}/{label_col}_model")


def predict(df: DataFrame, label_col: str, folder: str) -> DataFrame:
    """Add the saved model's ``prediction`` column, which is a probability for binomial models."""
    return (
        PipelineModel.load(f"{folder}/{label_col}_model").transform(df).drop("features")
    )


def area_under_roc(
    scored: DataFrame, label_col: str, probability_col: str
) -> float | None:
    """Return ROC AUC with scores binned to four decimals, or None if either class is missing."""
    bins = summarize(
        derive(scored, step=f"floor({probability_col} * {_SCORE_BINS})"),
        "step",
        hits=f"double(count_if({label_col}))",
        misses=f"double(count_if(NOT {label_col}))",
    )
    ranked = derive(bins, beaten="sum(misses) OVER (ORDER BY step) - misses / 2")
    auc_expr = safe_divide("sum(hits * beaten)", "sum(hits) * sum(misses)")
    return summarize(ranked, area=auc_expr).first().area
