"""Approximate results stay within their documented error bounds."""

import pytest

from martwright.definitions import load_definition, resolve_dependencies
from martwright.estimates import counts, queries
from tests.support import query


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def query_star_view(source_dir, sql):
    return query(source_dir, resolve_dependencies(f"-- uses: star_view\n{sql}"))


def test_approx_column_profile_is_within_tolerance(spark, source_dir):
    exact = {
        row[:4]: row[4] for row in query(source_dir, load_definition("column_profile"))
    }
    estimated = queries.approx_profile_columns(spark, source_dir).collect()
    assert {row[:4]: row[4] for row in estimated} == pytest.approx(
        exact, rel=0.05, abs=2
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    # Of 400,000 rows, ten ids have exactly 0.1% each and forty have 0.025%; 10% have a null id.
    product_expr = """CASE WHEN id % 1000 < 10 THEN 'top ' || id % 1000
        WHEN id % 1000 < 20 THEN 'minor ' || id % 4000 WHEN id % 1000 < 900 THEN string(id) END"""
    items_df = spark.range(0, 400_000, 1, 7).selectExpr(
        f"{product_expr} AS product_id", "'' AS seller_id"
    )
    heavy_hitters = counts.find_heavy_hitters(items_df).collect()
    expected = {("product", f"top {n}"): 400 for n in range(10)} | {
        ("seller", ""): 400_000
    }
    assert {row[:2]: row.approx_rows for row in heavy_hitters} == pytest.approx(
        expected, abs=200
    )
    assert {row.total_rows for row in heavy_hitters} == {400_000}


def test_handles_empty_exports(spark, empty_dir):
    profile = queries.approx_profile_columns(spark, empty_dir).collect()
    assert [row[2:] for row in profile] == [(0, 0, 0)] * 47
    for job in (
        queries.approx_distinct_customers,
        queries.approx_best_sellers,
        queries.approx_category_percentiles,
        queries.approx_customer_segments,
    ):
        assert job(spark, empty_dir).collect() == []
