"""Validate insert requests for transactions that users submit individually."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import coalesce_zero, stable_id
from ledgerloom.operators.frames import (
    prepare_lookup_side,
    semi_join,
    materialize,
    union_by_name,
)
from ledgerloom.operators.holdings import (
    find_first_overflows,
    may_overflow,
    with_signed_amount,
)
from ledgerloom.operators.quality import TRANSACTION_RULES
from ledgerloom.operators.timeline import Timeline, total
from ledgerloom.tables import EXTERNAL_ID, INSERT_OUTCOMES, LEDGER, POSITION


def validate_requests(
    requests: DataFrame, ledger: DataFrame, tokens: DataFrame, users: DataFrame
) -> DataFrame:
    """Deduplicate requests and assign each an ``outcome``, as if applied in ``request_no`` order.

    The outcome is the first match among INVALID, DUPLICATE, UNKNOWN_USER and UNKNOWN_TOKEN, otherwise
    INSERTED. Only external id uniqueness depends on the order, and each id goes to the first otherwise
    valid request, so all requests can be validated in parallel.
    """

    def prepare_flagged_lookup(df: DataFrame, flag_col: str) -> DataFrame:
        return prepare_lookup_side(df.withColumn(flag_col, F.lit(True)))

    existing_ids = semi_join(
        ledger.select(*EXTERNAL_ID), requests, EXTERNAL_ID
    ).distinct()
    known_users = semi_join(users.select("user_id"), requests, ["user_id"])
    initial_outcome = (
        F.when(F.size(TRANSACTION_RULES.broken()) > 0, "INVALID")
        .when(F.col("_is_stored"), "DUPLICATE")
        .when(F.col("_has_user").isNull(), "UNKNOWN_USER")
        .when(F.col("_has_token").isNull(), "UNKNOWN_TOKEN")
        .otherwise("INSERTED")
    )
    validated = materialize(
        requests.dropDuplicates(["request_no"])
        .join(prepare_flagged_lookup(existing_ids, "_is_stored"), EXTERNAL_ID, "left")
        .join(prepare_flagged_lookup(known_users, "_has_user"), "user_id", "left")
        .join(
            prepare_flagged_lookup(
                tokens.selectExpr("symbol as token_symbol"), "_has_token"
            ),
            "token_symbol",
            "left",
        )
        .select(*requests.columns, initial_outcome.alias("outcome"))
    )
    first_valid_requests = (
        validated.filter("outcome = 'INSERTED' and external_tx_id is not null")
        .groupBy(*EXTERNAL_ID)
        .agg(F.min("request_no").alias("_claimed_by"))
    )
    is_batch_duplicate = (F.col("outcome") != "INVALID") & (
        F.col("request_no") > F.col("_claimed_by")
    )
    return validated.join(
        prepare_lookup_side(first_valid_requests), EXTERNAL_ID, "left"
    ).select(
        *requests.columns,
        F.when(is_batch_duplicate, "DUPLICATE")
        .otherwise(F.col("outcome"))
        .alias("outcome"),
    )


def validate_requests_with_overflow_check(
    requests: DataFrame,
    ledger: DataFrame,
    tokens: DataFrame,
    users: DataFrame,
    holdings: DataFrame,
) -> DataFrame:
    """Run and materialize ``validate_requests``, marking requests that would overflow a holding as OVERFLOW."""
    validated = materialize(validate_requests(requests, ledger, tokens, users))
    rejected = []
    if may_overflow(holdings, get_inserted_transactions(validated)):
        while not (
            overflows := materialize(
                find_first_overflows(
                    holdings, get_inserted_transactions(validated), ["request_no"]
                )
            )
        ).isEmpty():
            rejected.append(
                validated.join(overflows, "request_no").withColumn(
                    "outcome", F.lit("OVERFLOW")
                )
            )
            remaining = validated.drop("outcome").join(
                overflows, "request_no", "left_anti"
            )
            validated = materialize(validate_requests(remaining, ledger, tokens, users))
    return union_by_name(validated, *rejected)


def get_inserted_transactions(validated: DataFrame) -> DataFrame:
    """Build ledger rows for the inserted requests, timestamped with their ``received_at``."""
    defaults = {
        "tx_id": stable_id("submitted", "request_no"),
        "fee": coalesce_zero("fee"),
        "source_file_id": F.lit(None).cast("string"),
        "created_at": F.col("received_at"),
        "updated_at": F.col("received_at"),
    }
    return (
        validated.filter("outcome = 'INSERTED'")
        .withColumns(defaults)
        .select("request_no", *LEDGER.columns)
    )


def build_request_outcomes(validated: DataFrame, holdings: DataFrame) -> DataFrame:
    """Build an outcome row for each request, including the resulting holding for inserted requests."""
    inserted = with_signed_amount(get_inserted_transactions(validated)).withColumn(
        "outcome", F.lit("INSERTED")
    )
    opening_balances = semi_join(holdings, inserted, POSITION).selectExpr(
        *POSITION, "total_amount as signed_amount"
    )
    timeline = Timeline(
        union_by_name(inserted, opening_balances),
        POSITION,
        ["request_no"],
        like=inserted,
    )
    inserted_outcomes = timeline.running(
        holding_after=total("signed_amount")
    ).rows.filter("request_no is not null")
    return union_by_name(
        inserted_outcomes, validated.filter("outcome != 'INSERTED'")
    ).select(*INSERT_OUTCOMES.columns)
