"""Shared helpers for corpus operators: reading tables, batching Arrow UDFs and materializing reused results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from ledgerloom.llm.arrays import bounded_slices
from ledgerloom.operators.frames import estimate_size_bytes, materialize
from ledgerloom.session import prepare

# Maximum bytes of text that a task processes at once. A longer text gets a batch of its own.
BATCH_BYTES = 2 << 20

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_NULL_ID_SENTINEL = 2**63 - 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return prepare(spark).read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(False)
    )


def text_bytes() -> Column:
    """Return ``text`` as binary, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def valid_text() -> Column:
    """Return ``text`` with invalid UTF-8 replaced by U+FFFD, treating null as empty."""
    return F.make_valid_utf8(text_bytes().cast("string"))


def document_order() -> Column:
    """Return ``doc_id`` as a non-null sort key that orders null ids last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))


def prepare_for_udf(docs: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size, and repartition a corpus too small to split so that it uses every core."""
    spark = docs.sparkSession
    spark.conf.set(_ARROW_BATCH_BYTES, str(2 * BATCH_BYTES))
    cores = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(cores)
        if estimate_size_bytes(docs) < cores * 2 * BATCH_BYTES
        else docs
    )


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its shuffle files."""
    conf = df.sparkSession.conf
    previous_setting = conf.get(_FREE_SHUFFLE_FILES)
    conf.set(_FREE_SHUFFLE_FILES, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_FREE_SHUFFLE_FILES, previous_setting)


def batch_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    max_size: int = BATCH_BYTES,
    movable: bool = False,
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that processes ``max_size`` bytes or list items of its first column at a time.

    A ``movable`` UDF is deterministic: Spark runs adjacent ones in a single Python worker, but re-evaluates them
    for filters on their output.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_slices(*columns):
        results = [
            func(*(column[part] for column in columns))
            for part in _slices(columns[0], max_size)
        ]
        return pa.concat_arrays(
            [pa.array([], arrow_type), *(result.cast(arrow_type) for result in results)]
        )

    udf = F.arrow_udf(apply_in_slices, spark_type)
    return udf if movable else udf.asNondeterministic()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, casting the column dicts that it yields to ``schema``."""
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches):
        for columns in func(batches):
            yield pa.record_batch(columns).select(arrow_schema.names).cast(arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_partition, spark_schema)


def text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``max_bytes`` of ``text``, or a single oversized row."""
    for batch in batches:
        for part in _slices(batch["text"], max_bytes):
            yield batch[part]


def _slices(column: pa.Array, max_size: int) -> Iterator[slice]:
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return bounded_slices(pc.fill_null(length_func(column), 0).to_numpy() + 1, max_size)


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``docs``."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name


def join_lookup(
    docs: DataFrame,
    lookup_df: DataFrame,
    keys: dict[str, Column],
    output: str,
    how: str = "left",
) -> DataFrame:
    """Join ``docs`` to ``lookup_df`` on ``keys``, adding the matching row as the struct column ``output``.

    Join keys are computed before the join to avoid shuffling text that is only needed for its hash.
    """
    key_cols = {name: unique_column_name(docs, f"{output}_{name}") for name in keys}
    keyed = docs.withColumns({key_cols[name]: key for name, key in keys.items()})
    structs = lookup_df.select(F.struct(*lookup_df.columns).alias(output))
    return keyed.join(
        structs, [F.col(output)[name] == F.col(key_cols[name]) for name in keys], how
    ).drop(*key_cols.values())
