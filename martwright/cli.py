"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from martwright.estimates import queries as estimates
from martwright.models import queries as models
from martwright.plans import queries as plans
from martwright.plans.calendar import DEFAULT_YEARS, YEARS_SETTING, Years
from martwright.plans.master import save_master
from martwright.quality import profile
from martwright.quality import queries as quality
from martwright.reports import queries as reports
from martwright.session import build_session
from martwright.sources import queries as sources
from martwright.sources.database import Database
from martwright.sources.exports import Exports
from martwright.sources.landing import ingest_files
from martwright.sources.schemas import SOURCES, WAREHOUSE_SOURCES
from martwright.streaming import customers, items, orders
from martwright.streaming.feeds import read_source_stream
from martwright.warehouse import (
    build,
    corrections,
    loads,
    publish,
    refresh,
    reporting,
    tracking,
    verify,
)
from martwright.warehouse.store import Warehouse

QUERIES = {
    name: function
    for module in (sources, plans, quality, reports, estimates, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


@dataclass(frozen=True)
class StreamSpec:
    """A streaming job's start function, input feeds and additional required arguments."""

    start: Callable
    feeds: tuple[str, ...]
    needs_exports: bool = False
    takes_years: bool = False


STREAMS = {
    "facts": StreamSpec(items.stream_facts, ("order_items",), needs_exports=True),
    "monthly-revenue": StreamSpec(
        items.stream_monthly_revenue,
        ("order_items",),
        needs_exports=True,
        takes_years=True,
    ),
    "customers": StreamSpec(customers.stream_dimension, ("customers",)),
    "rfm": StreamSpec(
        customers.stream_rfm, ("orders",), needs_exports=True, takes_years=True
    ),
    "hourly-orders": StreamSpec(orders.stream_hourly_orders, ("orders",)),
    "payment-matches": StreamSpec(
        orders.stream_payment_matches, ("orders", "payments")
    ),
    "overdue-orders": StreamSpec(orders.stream_overdue_orders, ("orders",)),
}


def _format_job_list(jobs: dict[str, Callable]) -> str:
    return "\n".join(
        f"{name}: {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )


_ARGUMENTS = {
    "sources": {"help": "folder of raw exports"},
    "source": {"choices": SOURCES, "metavar": "source", "help": ", ".join(SOURCES)},
    "warehouse": {"help": "folder of the warehouse"},
    "output": {"help": "folder to save into"},
    "inbox": {"help": "folder with one subfolder of arriving Parquet files per source"},
    "statement": {"help": "a Spark SQL query over the warehouse's tables"},
    "query": {
        "choices": QUERIES,
        "metavar": "query",
        "help": _format_job_list(QUERIES),
    },
    "stream": {
        "choices": STREAMS,
        "metavar": "stream",
        "help": _format_job_list(
            {name: stream.start for name, stream in STREAMS.items()}
        ),
    },
    "--sources": {
        "help": "folder of the Parquet exports that the stream joins its feed with"
    },
    "--every": {
        "help": "keep running at this interval, as in '5 minutes'; else catch up and stop"
    },
    "--parquet": {
        "action": "store_true",
        "help": "read raw_<source>.parquet instead of CSV",
    },
    "--years": {
        "nargs": 2,
        "type": int,
        "default": DEFAULT_YEARS,
        "metavar": ("FIRST", "LAST"),
        "help": "the calendar; purchases outside it do not become facts",
    },
    "--portions": {
        "type": int,
        "default": 1,
        "help": "commit the facts in this many parts",
    },
    "--stale-months": {
        "action": "store_true",
        "help": "refresh only the months with new facts",
    },
    "--save": {
        "metavar": "PATH",
        "help": "write the whole result to a new Parquet folder",
    },
}

_EXPORT_ARGUMENTS = ("sources", "--parquet")


def takes(*arguments: str) -> Callable:
    """Mark a method as a subcommand that accepts the given CLI arguments."""

    def decorator(method: Callable) -> Callable:
        method.arguments = arguments
        return method

    return decorator


@dataclass(frozen=True)
class Commands:
    """Subcommands marked with ``@takes``. Docstrings become help text and results are displayed."""

    spark: SparkSession
    args: argparse.Namespace

    @takes(*_EXPORT_ARGUMENTS, "warehouse", "--years")
    def build(self) -> DataFrame:
        """Run the full pipeline, from the exports to the gold tables."""
        with self._exports() as exports:
            return build.build(exports, self._warehouse, self._years)

    @takes("source", "sources", "output")
    def ingest(self) -> DataFrame:
        """Convert a source's CSV files to Parquet and quarantine malformed records."""
        records = ingest_files(
            self.spark, self.args.source, self.args.sources, self.args.output
        )
        return records.groupBy("status").count()

    @takes(*_EXPORT_ARGUMENTS, "--save")
    def profile(self) -> DataFrame:
        """Count the missing and distinct values of every source column."""
        read_exports = Exports.from_parquet if self.args.parquet else Exports.from_csv
        return profile.profile_columns(read_exports(self.spark, self.args.sources))

    @takes(*_EXPORT_ARGUMENTS, "output")
    def clean(self) -> None:
        """Save the master table as CSV."""
        with self._exports() as exports:
            save_master(exports, self.args.output)

    @takes(*_EXPORT_ARGUMENTS, "warehouse", "--years")
    def load_dimensions(self) -> DataFrame:
        """Insert new dates, customers, products and sellers into the dimension tables."""
        with self._exports(loads.DIMENSION_SOURCES) as exports:
            loads.load_dimensions(exports, self._warehouse, self._years)
        return verify.verify_dimensions(self._warehouse)

    @takes(*_EXPORT_ARGUMENTS, "warehouse", "--years", "--portions")
    def load_facts(self) -> DataFrame:
        """Insert new dimension and fact rows, then validate the fact keys."""
        warehouse = self._warehouse
        num_chunks = self.args.portions
        with self._exports() as exports:
            if num_chunks > 1:
                list(
                    loads.load_facts_in_chunks(
                        exports, warehouse, num_chunks, self._years
                    )
                )
            else:
                loads.load_facts(exports, warehouse, self._years)
        return verify.verify_facts(warehouse.star())

    @takes(*_EXPORT_ARGUMENTS, "warehouse", "--years")
    def backfill(self) -> DataFrame:
        """Extend the calendar, backfill previously excluded sales and rebuild the gold tables."""
        with self._exports() as exports:
            load = corrections.backfill_years(exports, self._warehouse, self._years)
        return corrections.summarize_loads_by_year(
            self._warehouse, backfill=load
        ).orderBy("purchase_year")

    @takes(*_EXPORT_ARGUMENTS, "warehouse")
    def recover(self) -> DataFrame:
        """Repair fact foreign keys after dimensions are restored from an older backup."""
        with self._exports() as exports:
            repaired = corrections.recover_dimensions(exports, self._warehouse)
        return repaired.groupBy("repaired_keys").count()

    @takes(*_EXPORT_ARGUMENTS, "warehouse", "--years")
    def restate(self) -> DataFrame:
        """Insert, update and delete facts to match the latest records in full exports."""
        with self._exports() as exports:
            changes = corrections.restate_facts(exports, self._warehouse, self._years)
        return changes.groupBy("change_type").count()

    @takes(*_EXPORT_ARGUMENTS, "warehouse")
    def upsert_orders(self) -> None:
        """Upsert exported order records into the current order state table."""
        with self._exports(["orders"]) as exports:
            tracking.upsert_orders(exports["orders"], self._warehouse)

    @takes(*_EXPORT_ARGUMENTS, "warehouse")
    def address_history(self) -> None:
        """Rebuild the customer address history table."""
        with self._exports(["customers"]) as exports:
            tracking.refresh_address_history(exports["customers"], self._warehouse)

    @takes("warehouse", "output")
    def analyse(self) -> DataFrame:
        """Run and save the business analyses."""
        saved_reports = reporting.run_business_analyses(
            self._warehouse, self.args.output
        )
        return verify.report_totals(saved_reports)

    @takes("warehouse", "output")
    def window_reports(self) -> DataFrame:
        """Save the ranking, running-total and growth reports."""
        return verify.report_totals(
            reporting.run_sql_analytics(self._warehouse, self.args.output)
        )

    @takes("warehouse", "--stale-months")
    def refresh_gold(self) -> None:
        """Refresh the gold tables."""
        job = (
            refresh.refresh_stale_months
            if self.args.stale_months
            else refresh.refresh_gold
        )
        job(self._warehouse)

    @takes("warehouse")
    def publish(self) -> DataFrame:
        """Publish the gold tables to the database at MARTWRIGHT_JDBC_URL and verify the copies."""
        database = Database.from_environment()
        publish.publish_gold(self._warehouse, database)
        return publish.verify_publication(self._warehouse, database)

    @takes("warehouse")
    def tables(self) -> DataFrame:
        """List the warehouse tables with their row counts and revenue."""
        if not (tables := self._warehouse.tables()):
            raise SystemExit(f"There are no tables in {self.args.warehouse}.")
        return verify.table_totals(tables)

    @takes("warehouse", "--save")
    def verify(self) -> DataFrame:
        """Run a read-only check for missing keys and for missing, empty or stale tables."""
        return verify.verify_warehouse(self._warehouse).orderBy("table_name")

    @takes("warehouse")
    def expired(self) -> None:
        """List directories that were superseded over a day ago and can be deleted."""
        for folder in self._warehouse.expired_folders():
            print(folder)

    @takes("warehouse", "statement", "--save")
    def sql(self) -> DataFrame:
        """Run a SQL query against the warehouse tables."""
        return self._warehouse.sql(self.args.statement)

    @takes("query", "sources", "--years", "--save")
    def query(self) -> DataFrame:
        """Run one report, audit, estimate or model directly on Parquet exports."""
        self.spark.conf.set(YEARS_SETTING, "{}-{}".format(*self._years))
        try:
            return QUERIES[self.args.query](self.spark, self.args.sources)
        finally:
            self.spark.conf.unset(YEARS_SETTING)

    @takes("stream", "inbox", "warehouse", "--sources", "--years", "--every")
    def stream(self) -> None:
        """Stream incoming files into a live table; the facts stream uses the stored calendar."""
        spec = STREAMS[self.args.stream]
        inputs = [
            read_source_stream(self.spark, f"{self.args.inbox}/{feed}", feed)
            for feed in spec.feeds
        ]
        if spec.needs_exports:
            if not self.args.sources:
                raise SystemExit(f"The {self.args.stream} stream needs --sources.")
            inputs.append(Exports.from_parquet(self.spark, self.args.sources))
        calendar_kwargs = {"years": self._years} if spec.takes_years else {}
        spec.start(
            *inputs, self._warehouse, self.args.every, **calendar_kwargs
        ).awaitTermination()

    @property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse)

    @property
    def _years(self) -> Years:
        return Years(*self.args.years)

    def _exports(
        self, required_sources: Sequence[str] = WAREHOUSE_SOURCES
    ) -> AbstractContextManager:
        if self.args.parquet:
            return nullcontext(Exports.from_parquet(self.spark, self.args.sources))
        return build.staged_csv(self.spark, self.args.sources, required_sources)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected subcommand and show or save its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    spark = build_session(args.master)
    spark.sparkContext.setLogLevel(args.spark_log)
    result = args.command(Commands(spark, args))
    if getattr(args, "save", None):
        result.write.parquet(args.save)
    elif result is not None:
        result.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "martwright", description="An e-commerce warehouse on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit has set one"
    )
    parser.add_argument(
        "--spark-log", default="ERROR", help="the level of Spark's own log"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many result rows to show"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, method in vars(Commands).items():
        if hasattr(method, "arguments"):
            subparser = subparsers.add_parser(
                name.replace("_", "-"),
                help=method.__doc__,
                description=method.__doc__,
                formatter_class=argparse.RawTextHelpFormatter,
            )
            subparser.set_defaults(command=method)
            for argument in method.arguments:
                subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
