"""Utilities for materializing, joining and deduplicating DataFrames at scale.

Only bounded-size bitmaps get an explicit broadcast hint. Any other join side is broadcast only if it is within
Spark's broadcast threshold; otherwise the join shuffles, and adaptive query execution handles skewed keys.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ledgerloom.functions.columns import ColumnOrName, coalesce_zero
from ledgerloom.functions.spans import Span
from ledgerloom.functions.times import from_micros
from ledgerloom.session import parallelism, new_scratch_path
from ledgerloom.sources.files import FileSystem

# Spark's default input split size per scan task.
SCAN_TASK_BYTES = 128 << 20
# Prefilter a table only if it is at least this many times the size of the batch's keys.
PREFILTER_MIN_SIZE_RATIO = 4
# Keys per 64-bit word of the prefilter bitmap, and its maximum size. A denser bitmap gives more false positives.
KEYS_PER_WORD, MAX_BITMAP_WORDS = 2, 1 << 21

_materialized_folders: ContextVar[list[str]] = ContextVar("pinned_folders")


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to the shared scratch folder and read it back, optionally in the ``spark`` session.

    Like a checkpoint, this truncates the lineage and survives executor loss. Using Parquet also enables
    column pruning downstream and gives the optimizer the actual size instead of an estimate.
    """
    spark = spark or df.sparkSession
    folder = new_scratch_path(spark, "pinned")
    df.write.parquet(folder)
    _materialized_folders.get([]).append(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def temporary_pins(spark: SparkSession, keep_last: bool = False) -> Iterator[None]:
    """On exit, delete the folders that ``materialize`` created inside the block.

    With ``keep_last``, the last folder is retained as the block's result.
    """
    created_folders: list[str] = []
    outer_folders = _materialized_folders.get([])
    token = _materialized_folders.set(created_folders)
    try:
        yield
        if keep_last:
            outer_folders.append(created_folders.pop())
    finally:
        _materialized_folders.reset(token)
        for folder in created_folders:
            FileSystem(spark, folder).remove_folder(folder)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses to plan joins: file size, less pruned columns. Does not trigger a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame is within Spark's auto-broadcast threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def prepare_lookup_side(df: DataFrame) -> DataFrame:
    """Prepare the smaller side of a join so that Spark broadcasts it if its actual size allows.

    Spark estimates an aggregate to be about as large as its input, and would then shuffle the other
    side too. Materializing replaces that estimate with a measured size.
    """
    return df if is_broadcastable(df) else materialize(df)


def select_join_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the non-null join keys, for use as the right side of a semi or anti join.

    Keys too large to broadcast are deduplicated, so that a hot key is shuffled only once.
    """
    non_null_keys = df.select(*keys).dropna()
    return (
        non_null_keys
        if is_broadcastable(non_null_keys)
        else materialize(non_null_keys.distinct())
    )


def prefilter_by_keys(
    table: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split a table into candidate matches for ``keys`` and definite non-matches, without shuffling it.

    Keys too large to broadcast still fit in a bitmap of their hashes, so a later join shuffles only the
    candidates. If prefiltering is not worthwhile, return ``(table, None)``.
    """
    if is_broadcastable(keys) or not _can_prefilter(table, keys):
        return table, None
    flagged = _flag_candidate_rows(table, keys, "_is_suspect")
    return flagged.filter("_is_suspect").drop("_is_suspect"), flagged.filter(
        "not _is_suspect"
    ).drop("_is_suspect")


def _can_prefilter(table: DataFrame, keys: DataFrame) -> bool:
    key_types_match = table.select(*keys.columns).dtypes == keys.dtypes
    return key_types_match and estimate_size_bytes(
        table
    ) >= PREFILTER_MIN_SIZE_RATIO * estimate_size_bytes(keys)


def _flag_candidate_rows(table: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    key_hash = F.xxhash64(*keys.columns)
    num_words = min(keys.count() // KEYS_PER_WORD + 1, MAX_BITMAP_WORDS)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(num_words))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = materialize(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    joined = table.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    return joined.withColumn(
        flag_col, coalesce_zero("_bits").bitwiseAND(bit_mask) != 0
    ).drop(*bitmap.columns)


def semi_join(table: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of a large table whose key is in the batch, shuffling very few non-matching rows."""
    batch_keys = select_join_keys(batch, keys)
    return prefilter_by_keys(table, batch_keys)[0].join(
        batch_keys, list(keys), "left_semi"
    )


def semi_join_each(table: DataFrame, *key_sets: DataFrame) -> DataFrame:
    """Semi join a table with each key set from ``select_join_keys`` and union the results.

    A large table is scanned once to materialize the candidates for all key sets; the exact joins read only those.
    """
    if not all(
        is_broadcastable(keys) or _can_prefilter(table, keys) for keys in key_sets
    ):
        return union_by_name(
            *(
                prefilter_by_keys(table, keys)[0].join(keys, keys.columns, "left_semi")
                for keys in key_sets
            )
        )
    flagged = table
    keys_by_flag = {f"_may_match_{index}": keys for index, keys in enumerate(key_sets)}
    for flag, keys in keys_by_flag.items():
        if is_broadcastable(keys):
            flagged = flagged.join(
                keys.distinct().withColumn(flag, F.lit(True)), keys.columns, "left"
            )
        else:
            flagged = _flag_candidate_rows(flagged, keys, flag)
    candidates = materialize(flagged.filter(" or ".join(keys_by_flag)))
    matches = (
        candidates.filter(flag).join(keys, keys.columns, "left_semi")
        for flag, keys in keys_by_flag.items()
    )
    return union_by_name(*matches).drop(*keys_by_flag)


def anti_join(table: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of a large table whose key is not in a materialized batch, shuffling very few of them."""
    batch_keys = batch.select(*keys)
    candidates, non_candidates = prefilter_by_keys(table, batch_keys)
    unmatched = candidates.join(batch_keys, list(keys), "left_anti")
    return (
        unmatched
        if non_candidates is None
        else union_by_name(unmatched, non_candidates)
    )


def get_conflict_candidate_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the table keys that a batch must be checked against.

    An anti join cannot broadcast its left side. To avoid shuffling a large table for a small batch,
    the table is first filtered to the keys that the two may share.
    """
    existing_keys = table.select(*keys)
    batch_keys = batch.select(*keys)
    if is_broadcastable(batch_keys) and not is_broadcastable(existing_keys):
        return materialize(existing_keys.join(batch_keys, list(keys), "left_semi"))
    candidates, non_candidates = prefilter_by_keys(existing_keys, batch_keys)
    return existing_keys if non_candidates is None else materialize(candidates)


def filter_new_rows(
    batch: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in a large table. A key containing a null always counts as new."""
    return batch.join(
        get_conflict_candidate_keys(table, batch, keys), list(keys), "left_anti"
    )


def first_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    limit: int = 1,
) -> DataFrame:
    """Return the first ``limit`` rows per key. Spark also applies the limit within each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number)
        .filter(F.col("_place") <= limit)
        .drop("_place")
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_for_parallelism(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Repartition to full parallelism for a compute-heavy step, even if the input is small.

    Without partition ``keys``, the shuffle is skipped if the input is already large enough to fill every task.
    """
    num_partitions = parallelism(df.sparkSession)
    if (
        not keys
        and not df.isStreaming
        and estimate_size_bytes(df) >= num_partitions * SCAN_TASK_BYTES
    ):
        return df
    return df.repartition(num_partitions, *keys)


def get_column_span(df: DataFrame, col_name: str) -> Span | None:
    """Return the min-to-max range of a timestamp, date or integer column, or None if it has no values."""
    if isinstance(df.schema[col_name].dataType, IntegralType):
        min_value, max_value = df.agg(F.min(col_name), F.max(col_name)).first()
        return None if min_value is None else Span(min_value, max_value)
    span = get_column_span(
        df.select(F.unix_micros(F.col(col_name).cast("timestamp")).alias(col_name)),
        col_name,
    )
    return span and Span(from_micros(span.first), from_micros(span.last))
