"""Process holdings export requests, and bulk export all users' holdings to files."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.times import instant
from ledgerloom.jobs.prices import current_prices
from ledgerloom.operators.exports import (
    REQUESTS_PER_RUN,
    fulfil_exports,
    get_pending_exports,
    format_positions,
)
from ledgerloom.operators.frames import (
    first_per_key,
    semi_join,
    union_by_name,
    filter_new_rows,
)
from ledgerloom.operators.quality import TABLE_RULES, check_constraints
from ledgerloom.operators.valuation import value_positions
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.tables import EXPORT_REQUESTS, HOLDINGS

log = logging.getLogger(__name__)


def queue_export_requests(
    warehouse: Warehouse, requests: DataFrame, as_of: datetime
) -> DataFrame:
    """Queue new requests (``request_id``, ``user_id``, ``export_format``) with status PENDING.

    Existing request IDs are skipped. Returns the constraint violations of the rejected requests.
    """
    rules = TABLE_RULES[EXPORT_REQUESTS]
    result_defaults = {"result_url": F.lit(None), "completed_at": F.lit(None)}
    pending = requests.withColumns(
        {"status": F.lit("PENDING"), "created_at": instant(as_of), **result_defaults}
    )
    with warehouse.transaction() as txn:
        valid = first_per_key(
            pending.filter(F.size(rules.broken()) == 0),
            ["request_id"],
            ["user_id", "export_format"],
        )
        txn.append(
            EXPORT_REQUESTS,
            filter_new_rows(valid, txn.read(EXPORT_REQUESTS), EXPORT_REQUESTS.key),
        )
    return check_constraints(pending, rules, EXPORT_REQUESTS.key)


def fulfil_export_requests(
    warehouse: Warehouse, as_of: datetime, limit: int | None = REQUESTS_PER_RUN
) -> None:
    """Process the oldest ``limit`` pending requests (all if None), valuing only the requesting users' holdings."""
    with warehouse.transaction() as txn:
        batch = get_pending_exports(txn.read(EXPORT_REQUESTS), limit)
        if buckets := txn.partitions(EXPORT_REQUESTS, batch):
            holdings = semi_join(txn.read(HOLDINGS, buckets), batch, ["user_id"])
            processed = fulfil_exports(
                batch, value_positions(holdings, current_prices(txn)), as_of
            )
            unchanged = txn.read(EXPORT_REQUESTS, buckets).join(
                batch, EXPORT_REQUESTS.key, "left_anti"
            )
            txn.replace(EXPORT_REQUESTS, union_by_name(unchanged, processed), buckets)


def write_positions_csv(positions: DataFrame, output_dir: str) -> None:
    """Write valued holdings to a new directory of CSV files, each with a header."""
    format_positions(positions).write.csv(
        output_dir,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    log.info("holdings are exported to %s", output_dir)


def write_positions_json(positions: DataFrame, output_dir: str) -> None:
    """Write valued holdings to a new directory of JSON Lines files, with explicit nulls for unknown values."""
    format_positions(positions).write.json(output_dir, ignoreNullFields=False)
    log.info("holdings are exported to %s", output_dir)
