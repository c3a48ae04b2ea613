"""Cleaning rules for the customer, product and seller dimensions (first record per id)."""

from pyspark.sql import DataFrame

from martwright.functions.numbers import nan_to_null, round_even
from martwright.functions.text import (
    UNKNOWN,
    format_category_label,
    clean_city,
    clean_state,
    strip_whitespace,
)
from martwright.operators.frames import derive, project, summarize
from martwright.operators.joins import join_lookup
from martwright.operators.medians import Medians, compute_exact_medians
from martwright.storage import checkpoint

ENTITIES = ("customer", "product", "seller")

_SIZE_COLUMNS = ("product_length_cm", "product_height_cm", "product_width_cm")
PRODUCT_MEASURES = ("product_weight_g", *_SIZE_COLUMNS, "product_volume_cm3")

_VOLUME_EXPR = nan_to_null(" * ".join(_SIZE_COLUMNS))


def clean_address_exprs(entity: str) -> dict[str, str]:
    """Return expressions that clean the city, state and zip of a 'customer' or 'seller' record."""
    return {
        f"{entity}_city": clean_city(f"{entity}_city"),
        f"{entity}_state": clean_state(f"{entity}_state"),
        f"{entity}_zip": strip_whitespace(f"{entity}_zip_code_prefix"),
    }


def enrich_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Add volume and the English category name, falling back to the original, then 'unknown'."""
    # Grouping deduplicates the translations and tells Spark that the join cannot add rows.
    english_col = "product_category_name_english"
    category_names = summarize(
        translation, "product_category_name", **{english_col: f"min({english_col})"}
    )
    return derive(
        join_lookup(products, category_names, "product_category_name", "left"),
        product_category=(
            f"coalesce(product_category_name_english, product_category_name, '{UNKNOWN}')"
        ),
        product_volume_cm3=_VOLUME_EXPR,
    )


def format_product_attributes(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Add the formatted category label and rounded volume used by the product dimension."""
    return derive(
        enrich_products(products, translation),
        product_category=format_category_label("product_category"),
        product_volume_cm3=round_even("product_volume_cm3"),
    )


def compute_product_medians(products: DataFrame) -> Medians:
    """Compute the medians used to impute missing measures in the product dimension.

    Volume is imputed with its own median, never recomputed from imputed length, height and width.
    """
    measures = project(
        products,
        "product_weight_g",
        *_SIZE_COLUMNS,
        product_volume_cm3=round_even(_VOLUME_EXPR),
    )
    return compute_exact_medians(checkpoint(measures), PRODUCT_MEASURES)
