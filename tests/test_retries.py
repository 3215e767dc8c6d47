"""Tests for Spark retries of tasks that fail after emitting their rows, as happens on executor loss."""

from pyspark import TaskContext

from ledgerloom.jobs.changes import apply_changes
from ledgerloom.jobs.setup import initialise
from ledgerloom.plans import change_feed_sql
from ledgerloom.sources.parquet import read_table
from ledgerloom.tables import (
    AUDIT_LOG,
    HOLDINGS,
    LEDGER,
    LEDGER_CHANGES,
    UPLOAD_FILES,
    UPLOADS,
)
from tests.comparison import assert_same_table, run_sql


def inject_task_failure(df):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure that is made up for the test")

    return df.mapInArrow(fail_on_first_attempt, df.schema)


def test_changes_are_applied_exactly_once_after_task_retry(
    spark, warehouse, awkward, awkward_dir
):
    initialise(warehouse, awkward_dir)
    apply_changes(
        warehouse, inject_task_failure(read_table(spark, awkward_dir, LEDGER_CHANGES))
    )

    assert_same_table(
        warehouse.read(HOLDINGS).toArrow(),
        run_sql(awkward_dir, change_feed_sql.MAINTAIN_HOLDINGS),
    )
    assert warehouse.read(AUDIT_LOG).count() == len(
        {row["seq"] for row in awkward[LEDGER_CHANGES]}
    )
