"""Log and save model evaluation metrics."""

import logging

from pyspark.sql import SparkSession

from martwright.operators.frames import project
from martwright.operators.medians import double_literal
from martwright.storage import save

log = logging.getLogger(__name__)


def save_model_metrics(
    spark: SparkSession, folder: str, name: str, **figures: float | None
) -> None:
    """Log a model's metrics and save them in ``folder`` as the one-row table ``<name>_quality``."""
    log.info("Quality of %s: %s.", name, figures)
    columns = {metric: double_literal(value) for metric, value in figures.items()}
    save(project(spark.range(0, 1, 1, 1), **columns), folder, f"{name}_quality")
