"""Row-level access control: row ownership and read and write permissions.

These functions only filter data. Access to the underlying files must be restricted by the platform.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import tables
from ledgerloom.operators.frames import union_by_name
from ledgerloom.tables import Table

ANONYMOUS = "anonymous"

# Tables readable by everyone. In all other tables, a row is visible only to its owner (user_id).
PUBLIC_TABLES = {
    tables.TOKENS,
    tables.TOKEN_PRICES,
    tables.CURRENT_PRICES,
    tables.LEADERBOARD_SNAPSHOTS,
}

# Operations that users may perform on their own rows. All other tables are written only by jobs.
OWNER_WRITE_PERMISSIONS = {
    tables.LEDGER: ("INSERT", "UPDATE", "DELETE"),
    tables.UPLOAD_FILES: ("INSERT",),
    tables.UPLOADS: ("INSERT",),
    tables.EXPORT_REQUESTS: ("INSERT",),
}


def filter_visible_rows(
    df: DataFrame, table: Table, viewer_id: str | None
) -> DataFrame:
    """Return the rows of a table that the viewer may read. A ``viewer_id`` of None means an anonymous viewer."""
    if table in PUBLIC_TABLES:
        return df
    if viewer_id is None or "user_id" not in table.columns:
        return df.filter(F.lit(False))
    return df.filter(F.col("user_id") == viewer_id)


def count_visible_rows(
    users: DataFrame, datasets: Mapping[str, tuple[Table, DataFrame]]
) -> DataFrame:
    """Count the rows visible to each user and to an anonymous viewer, with one column per named table."""
    private_dfs = {
        name: df for name, (table, df) in datasets.items() if table not in PUBLIC_TABLES
    }
    private_counts = (
        union_by_name(
            *(
                df.select("user_id", F.lit(name).alias("counted_as"))
                for name, df in private_dfs.items()
            )
        )
        .groupBy("user_id")
        .agg(
            *(
                F.count_if(F.col("counted_as") == name).alias(name)
                for name in private_dfs
            )
        )
    )
    viewers = union_by_name(
        users.select("user_id").join(private_counts, "user_id", "left"),
        users.sparkSession.range(1, numPartitions=1).select(
            F.lit(ANONYMOUS).alias("user_id")
        ),
    )
    public_counts = {
        name: df.agg(F.count("*")).scalar()
        for name, (_, df) in datasets.items()
        if name not in private_dfs
    }
    return (
        viewers.fillna(0)
        .withColumns(public_counts)
        .select(F.col("user_id").alias("viewer_id"), *datasets)
    )


def authorize_changes(
    changes: DataFrame, table: Table, actor_col: str = "actor_id"
) -> DataFrame:
    """Add ``allowed``, true if the table permits the operation and the actor owns the row before and after it."""
    op = F.col("op")
    owns_old = (op == "INSERT") | (F.col("old_row.user_id") == F.col(actor_col))
    owns_new = (op == "DELETE") | (F.col("new_row.user_id") == F.col(actor_col))
    allowed = (
        op.isin(list(OWNER_WRITE_PERMISSIONS.get(table, ()))) & owns_old & owns_new
    )
    return changes.withColumn("allowed", allowed.eqNullSafe(True))


def get_closed_accounts(users: DataFrame) -> DataFrame:
    """Return the ids of soft-deleted users, whose rows are due to be purged."""
    return users.filter("deleted_at is not null").select("user_id")


def exclude_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Drop rows owned by any of ``users``. Rows with a null or unknown owner are kept."""
    return df.join(users.select("user_id"), "user_id", "left_anti").select(*df.columns)
