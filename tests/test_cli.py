"""End-to-end tests that run the CLI commands in sequence, as an operator would."""

import pytest

from martwright.cli import main
from martwright.streaming.customers import live_rfm


@pytest.mark.usefixtures("spark")
def test_load_refresh_and_query(worked_dir, tmp_path, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    warehouse = tmp_path / "warehouse"
    with pytest.raises(SystemExit, match="no tables"):
        run_cli("tables", warehouse)
    years = ("--years", 2017, 2017)
    assert "|dim_date|365|" in run_cli(
        "load-dimensions", worked_dir, warehouse, "--parquet", *years
    )
    load_output = run_cli(
        "load-facts", worked_dir, warehouse, "--parquet", *years, "--portions", 2
    )
    assert "|5|4|462.00|" in load_output
    run_cli("refresh-gold", warehouse, "--stale-months")
    assert "|gold_monthly_revenue|2|462.00|" in run_cli("tables", warehouse)
    verify_output = run_cli("verify", warehouse)
    assert (
        "|fact_orders|ok|5|" in verify_output
        and "|gold_customer_segments|missing|" in verify_output
    )
    assert run_cli("expired", warehouse) == ""
    max_revenue_sql = "SELECT max(total_revenue) FROM gold_monthly_revenue"
    assert "|297.00|" in run_cli("sql", warehouse, max_revenue_sql)


@pytest.mark.parametrize(
    ("years", "months"), [(["2017", "2017"], 2), (["2019", "2020"], 0)]
)
def test_query_filters_by_year_range(spark, worked_dir, tmp_path, years, months):
    main(
        [
            "query",
            "running_totals",
            worked_dir,
            "--years",
            *years,
            "--save",
            f"{tmp_path}/totals",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/totals").count() == months


def test_stream_processes_available_data_and_stops(
    worked, worked_dir, warehouse, tmp_path
):
    worked["orders"].write.parquet(f"{tmp_path}/inbox/orders")
    options = "--sources", worked_dir, "--years", "2017", "2017"
    main(["stream", "rfm", f"{tmp_path}/inbox", warehouse.location, *options])
    spend_df = live_rfm(warehouse).select("customer_id", "monetary")
    assert dict(spend_df.collect()) == {"c1": 363, "c2": 55, "c3": 44}
