"""Test helpers for measuring Spark reads and shuffles and capturing Parquet writes."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def count_rows_read(action: Callable[[], object]) -> int:
    """Run `action` and return the total number of rows its Spark tasks read from files."""
    context = SparkSession.active().sparkContext._jsc.sc()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        context.statusTracker().getJobInfo,
        range(first_job_id, context.dagScheduler().numTotalJobs()),
    )
    stage_ids = {
        stage_id for job in jobs if job.isDefined() for stage_id in job.get().stageIds()
    }
    tracked_stage_ids = (
        stage_id
        for stage_id in stage_ids
        if context.statusTracker().getStageInfo(stage_id).isDefined()
    )
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in tracked_stage_ids
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Collect a DataFrame and return the total number of shuffle records written."""

    def count_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            count_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return count_shuffle_records(df._jdf.queryExecution().executedPlan())


@contextmanager
def stored_frames() -> Iterator[list[tuple[str, DataFrame]]]:
    """Capture the output path and DataFrame of each Parquet write inside the block."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def capture_and_write(writer, path, **options):
        writes.append((path, writer._df))
        original_parquet(writer, path, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_and_write)
        yield writes
