"""A Spark e-commerce warehouse that builds a star schema and reports from marketplace exports."""

from martwright.plans.calendar import Years
from martwright.plans.star import ExportStar
from martwright.session import build_session
from martwright.sources.exports import Exports
from martwright.warehouse.store import Warehouse

__all__ = ["ExportStar", "Exports", "Warehouse", "Years", "build_session"]
