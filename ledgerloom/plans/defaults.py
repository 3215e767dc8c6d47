"""Default reporting period and scratch warehouse for queries."""

from __future__ import annotations

import inspect
import logging
from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import SparkSession

from ledgerloom.functions.times import DAY, to_utc
from ledgerloom.jobs.setup import register_external_tables, rebuild_holdings
from ledgerloom.session import new_scratch_path
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.tables import HOLDINGS, LEDGER, Table

FIRST_DAY = date(2025, 1, 1)
LAST_DAY = date(2025, 3, 31)

PERIOD_START = to_utc(FIRST_DAY)
LAST_MONTH_START = to_utc(LAST_DAY.replace(day=1))
AS_OF = to_utc(LAST_DAY + DAY)

log = logging.getLogger(__name__)


def get_time_arguments(query: Callable, as_of: datetime) -> dict[str, date]:
    """Return keyword arguments to run a query at ``as_of``, shifting its other date defaults by whole days."""
    offset = to_utc(as_of).date() - AS_OF.date()
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(query).parameters.items()
    }
    time_defaults = {
        name: default for name, default in defaults.items() if isinstance(default, date)
    }
    return {
        name: to_utc(as_of) if name == "as_of" else default + offset
        for name, default in time_defaults.items()
    }


def create_warehouse(spark: SparkSession, data_dir: str, *tables: Table) -> Warehouse:
    """Create a scratch warehouse from tables in ``data_dir``, rebuilding holdings from the ledger if requested."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    log.info("the tables of this run are stored in %s", warehouse.root)
    with warehouse.transaction():
        register_external_tables(
            warehouse,
            data_dir,
            *(LEDGER if table is HOLDINGS else table for table in tables),
        )
        if HOLDINGS in tables:
            rebuild_holdings(warehouse)
    return warehouse
