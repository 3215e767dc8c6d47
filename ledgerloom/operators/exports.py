"""Export users' valued holdings as documents and process the export request queue.

A document has one line per token that its user holds, so its size is bounded by the token catalogue,
regardless of the user's transaction count.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.times import instant
from ledgerloom.operators.frames import prepare_lookup_side, repartition_for_parallelism
from ledgerloom.tables import EXPORT_REQUESTS

# Exported fields in output order, and the data URL prefix for each format.
EXPORT_FIELDS = ["token_symbol", "total_amount", "value_usd"]
CSV_URL_PREFIX = "data:text/csv;base64,"
JSON_URL_PREFIX = "data:application/json;base64,"

REQUESTS_PER_RUN = 10


def export_csv(users: DataFrame, positions: DataFrame) -> DataFrame:
    """Build one CSV document per user; a user without holdings gets only the header."""
    return _build_documents(users, positions, _csv_document())


def export_json(users: DataFrame, positions: DataFrame) -> DataFrame:
    """Build one JSON array per user, with decimals as strings; a user without holdings gets ``[]``."""
    return _build_documents(users, positions, _json_document())


def format_positions(positions: DataFrame) -> DataFrame:
    """Cast the exported fields to strings, with all decimal places and no scientific notation."""
    return positions.select(
        "user_id", *(F.col(name).cast("string") for name in EXPORT_FIELDS)
    )


def get_pending_exports(
    requests: DataFrame, limit: int | None = REQUESTS_PER_RUN
) -> DataFrame:
    """Return the oldest ``limit`` pending requests with their ``queue_position``.

    If ``limit`` is None, return all pending requests without a position.
    """
    pending = requests.filter("status = 'PENDING'")
    if limit is None:
        return pending
    oldest_first = [F.asc_nulls_last("created_at"), F.asc("request_id")]
    oldest_requests = pending.orderBy(*oldest_first).limit(limit)
    queue_position = F.row_number().over(
        Window.partitionBy("status").orderBy(*oldest_first)
    )
    return oldest_requests.withColumn("queue_position", queue_position)


def fulfil_exports(
    requests: DataFrame, positions: DataFrame, as_of: datetime
) -> DataFrame:
    """Mark requests as READY and set ``result_url`` to a data URL containing the document.

    Each document is built once per user and format, even if it was requested several times.
    """
    is_csv = F.col("export_format") == "CSV"
    document = F.when(is_csv, _csv_document()).otherwise(_json_document())
    url = F.concat(
        F.when(is_csv, CSV_URL_PREFIX).otherwise(JSON_URL_PREFIX),
        F.replace(F.base64(document.cast("binary")), F.lit("\r\n")),
    )
    join_key = F.struct("user_id", "export_format")
    distinct_exports = requests.select("user_id", "export_format").distinct()
    urls = _with_lines(distinct_exports, positions).select(
        join_key.alias("_wish"), url.alias("result_url")
    )
    return (
        repartition_for_parallelism(requests.drop("result_url"))
        .join(prepare_lookup_side(urls), join_key == F.col("_wish"))
        .withColumns({"status": F.lit("READY"), "completed_at": instant(as_of)})
        .select(*EXPORT_REQUESTS.columns)
    )


def _build_documents(
    users: DataFrame, positions: DataFrame, document: Column
) -> DataFrame:
    return _with_lines(users.select("user_id"), positions).select(
        "user_id",
        F.size("lines").cast("bigint").alias("position_count"),
        document.alias("document"),
    )


def _with_lines(users: DataFrame, positions: DataFrame) -> DataFrame:
    lines = F.sort_array(F.collect_list(F.struct(*EXPORT_FIELDS)))
    lines_by_user = (
        format_positions(positions).groupBy("user_id").agg(lines.alias("lines"))
    )
    return users.join(lines_by_user, "user_id", "left").withColumn(
        "lines", F.coalesce("lines", F.array())
    )


def _csv_document() -> Column:
    """Render ``lines`` as CSV, quoting every non-null field and leaving nulls empty."""

    def quote_field(text: Column) -> Column:
        quote = F.lit('"')
        return F.coalesce(
            F.concat(quote, F.replace(text, quote, F.lit('""')), quote), F.lit("")
        )

    header = F.lit(",".join(f'"{name}"' for name in EXPORT_FIELDS))
    lines = F.transform(
        "lines",
        lambda line: F.concat_ws(
            ",", *(quote_field(line[name]) for name in EXPORT_FIELDS)
        ),
    )
    return F.concat_ws("\n", header, lines)


def _json_document() -> Column:
    return F.to_json("lines", {"ignoreNullFields": "false"})
