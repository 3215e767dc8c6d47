"""Partition a corpus into shards of bounded size by extendible hashing (Fagin et al., 1979).

A shard holds the documents whose hash starts with its bit prefix. A bucket is split on one more bit
only while it is too large, so adding documents reassigns only those in buckets that overflow.

The directory is indexed by hash prefix and stored in levels of ``directory_bits`` bits each. A deeper
level covers only the buckets that are still oversized at the level above, so one deep bucket does
not double the whole directory. Everything uses the DataFrame API, and nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.corpus import join_lookup, store, text_bytes, unique_column_name

HASH_BITS = 63
DEFAULT_SHARD_BYTES = 64 << 20


def document_hash() -> Column:
    """Return the 63-bit hash of a document's id and text. Its most significant bits index the directory."""
    return F.shiftrightunsigned(
        F.xxhash64(F.col("doc_id").cast("long"), text_bytes()), 1
    )


def assign_shards(
    docs: DataFrame,
    max_bytes: int = DEFAULT_SHARD_BYTES,
    directory_bits: int = 12,
    output: str = "shard",
) -> DataFrame:
    """Add a column with each document's shard assignment.

    ``output`` has the shard's ``id`` (a 1 bit followed by its prefix), its local ``depth``, its ``n_docs``
    and ``n_bytes`` of UTF-8 text, and ``overflows``. A shard overflows only if no bit can split it: it holds
    one text longer than ``max_bytes``, or duplicate rows with the same id and text. Identical texts with
    different ids are distributed like any other documents. Null text counts as zero bytes, a row with a null
    id is hashed by its text alone, and an empty table has no shards.
    """
    if max_bytes < 1 or not 1 <= directory_bits <= HASH_BITS:
        raise ValueError(
            "max_bytes must be positive, and directory_bits between 1 and 63"
        )
    hash_col, entry_col, shard_col = (
        unique_column_name(docs, name) for name in ("hash", "entry", "found_shard")
    )
    sharded = docs.withColumns({hash_col: document_hash(), shard_col: F.lit(None)})
    pending = store(
        docs.select(
            document_hash().alias("hash"), F.octet_length(text_bytes()).alias("n_bytes")
        )
    )

    for min_depth in range(0, HASH_BITS, directory_bits):
        max_depth = min(min_depth + directory_bits, HASH_BITS)
        level = store(_directory_level(pending, min_depth, max_depth, max_bytes))
        sharded = join_lookup(
            sharded, level, {"slot": _hash_prefix(hash_col, max_depth)}, entry_col
        )
        sharded = sharded.withColumn(
            shard_col, F.coalesce(shard_col, F.col(entry_col)["shard"])
        ).drop(entry_col)
        oversized = level.filter(F.col("shard").isNull())
        if oversized.isEmpty():
            break
        pending = store(
            pending.join(
                oversized, _hash_prefix("hash", max_depth) == F.col("slot"), "left_semi"
            )
        )
    return sharded.withColumn(output, F.col(shard_col)).drop(
        *{hash_col, shard_col} - {output}
    )


def write_shards(
    docs: DataFrame, folder: str, max_bytes: int = DEFAULT_SHARD_BYTES
) -> None:
    """Write one Parquet file per shard, under ``folder/shard=<id>``. The folder must not already exist."""
    sharded = assign_shards(docs, max_bytes).withColumn("shard", F.col("shard.id"))
    sharded.repartition("shard").write.partitionBy("shard").parquet(folder)


def _hash_prefix(hash_col: str, depth: int) -> Column:
    return F.shiftright(hash_col, HASH_BITS - depth)


def _directory_level(
    pending: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Map each occupied ``slot`` of ``max_depth`` bits to its shallowest enclosing bucket that needs no split.

    ``shard`` is null where the slot itself is still too large.
    """
    slots = pending.groupBy(_hash_prefix("hash", max_depth).alias("slot")).agg(
        F.count("*").alias("n_docs"),
        F.sum("n_bytes").alias("n_bytes"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    ancestors = slots.withColumn(
        "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
    ).withColumn(
        "id", F.expr(f"shiftleft(1L, depth) | shiftright(slot, {max_depth} - depth)")
    )
    final_buckets = (
        ancestors.groupBy("id", "depth")
        .agg(
            F.sum("n_docs").alias("n_docs"),
            F.sum("n_bytes").alias("n_bytes"),
            (F.min("lowest") == F.max("highest")).alias("is_one_key"),
        )
        .withColumn("overflows", F.col("n_bytes") > max_bytes)
        .filter(~F.col("overflows") | F.col("is_one_key"))
        .select(
            "id",
            F.struct("id", "depth", "n_docs", "n_bytes", "overflows").alias("shard"),
        )
    )
    candidates = ancestors.select("slot", "id").join(final_buckets, "id", "left")
    return candidates.groupBy("slot").agg(
        F.min_by("shard", "shard.depth").alias("shard")
    )
