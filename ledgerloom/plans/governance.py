"""Constraint validation, row-level access control and account deletion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.jobs import purge, reports
from ledgerloom.jobs.setup import SEED_TABLES
from ledgerloom.operators import access, quality
from ledgerloom.operators.audit import audit_changes
from ledgerloom.operators.changes import deduplicate_changes
from ledgerloom.operators.frames import union_by_name
from ledgerloom.operators.holdings import compute_holdings
from ledgerloom.plans.defaults import create_warehouse
from ledgerloom.sources.parquet import read_table, read_tables
from ledgerloom.tables import (
    APP_USERS,
    AUDIT_LOG,
    DIRECT_INSERTS,
    EXPORT_REQUESTS,
    EXTERNAL_ID,
    HOLDINGS,
    LATEST_VALUES,
    LEDGER,
    LEDGER_CHANGES,
    TOKEN_PRICES,
    TOKENS,
    UPLOAD_FILES,
    VALUE_HISTORY,
    Table,
)

_USER_OWNED_TABLES = (
    LEDGER,
    UPLOAD_FILES,
    VALUE_HISTORY,
    LATEST_VALUES,
    EXPORT_REQUESTS,
)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all row-level constraint violations in the submitted transactions."""
    requests = read_table(spark, data_dir, DIRECT_INSERTS)
    return quality.check_constraints(
        requests, quality.TRANSACTION_RULES, DIRECT_INSERTS.key
    ).distinct()


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find references to nonexistent users and tokens in stored tables and pending inputs."""

    def read_tables_as_dict(*tables: Table) -> dict[str, DataFrame]:
        return {table.name: read_table(spark, data_dir, table) for table in tables}

    users, tokens = read_tables(spark, data_dir, APP_USERS, TOKENS)
    return union_by_name(
        quality.find_orphans(
            read_tables_as_dict(*_USER_OWNED_TABLES, DIRECT_INSERTS),
            "user_id",
            users,
            "user_id",
        ),
        quality.find_orphans(
            read_tables_as_dict(LEDGER, DIRECT_INSERTS, TOKEN_PRICES),
            "token_symbol",
            tokens,
            "symbol",
        ),
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find external IDs that would be duplicated if the submitted transactions were loaded without validation."""
    ledger, requests = read_tables(spark, data_dir, LEDGER, DIRECT_INSERTS)
    return quality.duplicate_keys(
        union_by_name(
            ledger.select(*EXTERNAL_ID),
            requests.select("request_no", *EXTERNAL_ID).distinct(),
        ),
        EXTERNAL_ID,
        stored_rows=F.count_if(F.col("request_no").isNull()),
        request_rows=F.count("request_no"),
        first_request_no=F.min("request_no"),
    ).drop("row_count")


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each row-level, unique key and foreign key constraint."""
    return reports.integrity_report(create_warehouse(spark, data_dir, *SEED_TABLES))


def owner_visible_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per table that are visible to each user and to an anonymous viewer."""

    def read_with_definition(table: Table) -> tuple[Table, DataFrame]:
        return table, read_table(spark, data_dir, table)

    users, ledger, changes = read_tables(
        spark, data_dir, APP_USERS, LEDGER, LEDGER_CHANGES
    )
    sources = {
        "ledger_rows": read_with_definition(LEDGER),
        "holding_rows": (HOLDINGS, compute_holdings(ledger)),
        "upload_rows": read_with_definition(UPLOAD_FILES),
        "history_rows": read_with_definition(VALUE_HISTORY),
        "latest_rows": read_with_definition(LATEST_VALUES),
        "audit_rows": (
            AUDIT_LOG,
            audit_changes(changes).select("seq", "user_id").distinct(),
        ),
        "export_rows": read_with_definition(EXPORT_REQUESTS),
        "token_rows": read_with_definition(TOKENS),
        "price_rows": read_with_definition(TOKEN_PRICES),
    }
    return access.count_visible_rows(users, sources)


def authorize_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the actor of each ledger change was authorized to make it."""
    decisions = access.authorize_changes(
        read_table(spark, data_dir, LEDGER_CHANGES), LEDGER
    )
    return deduplicate_changes(
        decisions.select("seq", "op", "tx_id", "actor_id", "allowed")
    )


def purge_deleted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge soft-deleted users from all tables and return removed and retained row counts per table."""
    return purge.purge_deleted_users(
        create_warehouse(spark, data_dir, APP_USERS, HOLDINGS, *_USER_OWNED_TABLES)
    )
