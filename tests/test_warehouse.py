import re
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerloom import Warehouse
from ledgerloom.functions.spans import Span
from ledgerloom.jobs.setup import compact_tables
from ledgerloom.operators.frames import (
    prepare_lookup_side,
    materialize,
    temporary_pins,
    filter_new_rows,
)
from ledgerloom.session import get_shared_folder
from ledgerloom.sources.warehouse import NUMBERS_PER_PARTITION
from ledgerloom.tables import HOLDINGS, VALUE_HISTORY, Table
from tests.builders import (
    ago,
    populate_warehouse,
    make_df,
    collect_mapping,
    get_physical_plan,
    collect_tuples,
    value,
    write_tables,
)

ITEMS = Table(
    "items", {"id": "int", "label": "string"}, key=["id"], partitioned_by="id"
)
OTHERS = Table("others", ITEMS.columns, key=["id"])


def test_failed_write_rolls_back_all_tables(warehouse):
    populate_warehouse(warehouse, {ITEMS: [(1, "old")]})
    with pytest.raises(PySparkException), warehouse.transaction() as txn:
        txn.replace(ITEMS, make_df(ITEMS, [(1, "new")]))
        txn.append(OTHERS, make_df("id string, label string", [("not a number", "")]))
    assert collect_tuples(warehouse.read(ITEMS)) == [(1, "old")]
    assert warehouse.read(OTHERS).isEmpty()


def test_writes_are_isolated_until_outermost_transaction_commits(warehouse):
    with warehouse.transaction() as txn:
        populate_warehouse(warehouse, {ITEMS: [(1, "a")]})
        assert txn.read(ITEMS).count() == 1
        assert warehouse.read(ITEMS).isEmpty()
    assert warehouse.version().number == 1


def test_upserts_and_deletes(warehouse):
    expected = {}
    for step in range(4):
        rows = [
            (step % 3, f"step {step}"),
            ((step + 1) % 3, None),
            (NUMBERS_PER_PARTITION * step + 10, "kept"),
        ]
        with warehouse.transaction() as txn:
            txn.upsert(ITEMS, make_df(ITEMS, rows), deleted=F.col("label").isNull())
        expected = {
            key: label for key, label in (expected | dict(rows)).items() if label
        }
        assert collect_mapping(warehouse.read(ITEMS), "id", "label") == expected
    assert warehouse.version().stored_partitions(ITEMS) == dict.fromkeys(range(4), 1)


def test_adopted_files_are_never_modified(warehouse, tmp_path):
    other_partition_id = 5 * NUMBERS_PER_PARTITION
    adopted_path = (
        Path(
            write_tables(
                tmp_path, {ITEMS: [(1, "a"), (2, None), (other_partition_id, "a")]}
            )
        )
        / "items.parquet"
    )
    original_bytes = adopted_path.read_bytes()
    with warehouse.transaction() as txn:
        txn.adopt(ITEMS, [str(adopted_path)])
        txn.append(ITEMS, make_df(ITEMS, [(4, "a"), (5, "c")]))
        txn.replace_span(
            ITEMS, make_df(ITEMS, [(6, "a")]), Span(1, 6), only=F.col("label") == "a"
        )
    assert collect_mapping(warehouse.read(ITEMS), "id", "label") == {
        2: None,
        5: "c",
        6: "a",
        other_partition_id: "a",
    }
    assert adopted_path.read_bytes() == original_bytes


def test_only_partitions_in_span_are_read_replaced_and_compacted(warehouse):
    populate_warehouse(
        warehouse,
        {VALUE_HISTORY: [value("u1", days, ago(days=days)) for days in range(3)]},
    )
    oldest, middle, newest = warehouse.version().folders(VALUE_HISTORY)
    yesterday = Span(ago(days=1), ago(hours=1))
    assert re.search(
        r"PartitionFilters: \[[^]]*20250331",
        get_physical_plan(warehouse.read(VALUE_HISTORY, yesterday)),
    )

    with warehouse.transaction() as txn:
        txn.replace_span(
            VALUE_HISTORY,
            make_df(VALUE_HISTORY, [value("u1", 7, ago(hours=5))]),
            yesterday,
        )
        txn.append(
            VALUE_HISTORY, make_df(VALUE_HISTORY, [value("u1", 8, ago(hours=4))])
        )
    compact_tables(warehouse, VALUE_HISTORY)
    folders = warehouse.version().folders(VALUE_HISTORY)
    assert folders[:2] == [oldest, newest] and len(folders) == 3
    assert middle in warehouse.unused_folders(VALUE_HISTORY)
    assert sorted(collect_tuples(warehouse.read(VALUE_HISTORY), "total_value_usd")) == [
        (0,),
        (2,),
        (7,),
        (8,),
    ]


def test_single_user_read_and_upsert_touch_one_bucket(warehouse):
    populate_warehouse(
        warehouse, {HOLDINGS: [(f"u{i}", "BTC", Decimal(1)) for i in range(100)]}
    )
    folders_before = set(warehouse.version().folders(HOLDINGS))
    with warehouse.transaction() as txn:
        txn.upsert(HOLDINGS, make_df(HOLDINGS, [("u7", "BTC", Decimal(2))]))
    assert (
        len(folders_before) == 8
        and len(folders_before - set(warehouse.version().folders(HOLDINGS))) == 1
    )
    user_df = warehouse.read(HOLDINGS, "u7")
    assert re.search(
        r"PartitionFilters: \[[^]]*part#\w+ = \d", get_physical_plan(user_df)
    )
    assert collect_tuples(user_df, "user_id", "total_amount") == [("u7", 2)]


def test_transaction_cleans_up_materialized_files(warehouse):
    with warehouse.transaction() as txn:
        txn.append(ITEMS, df := materialize(make_df(ITEMS, [(1, "a")])))
    assert not Path(urlparse(df.inputFiles()[0]).path).exists()
    assert collect_tuples(warehouse.read(ITEMS)) == [(1, "a")]


def test_second_concurrent_commit_fails(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.transaction() as txn:
        txn.replace(ITEMS, make_df(ITEMS, [(1, "slow")]))
        populate_warehouse(Warehouse(spark, warehouse.root), {ITEMS: [(1, "quick")]})
    assert collect_tuples(warehouse.read(ITEMS)) == [(1, "quick")]


def test_materialize_uses_shared_folder_and_only_temporary_output_is_removed(spark):
    def get_input_folder(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    persistent_folder = get_input_folder(materialize(spark.range(1)))
    with temporary_pins(spark):
        temporary_folder = get_input_folder(materialize(spark.range(1)))
    assert persistent_folder.is_relative_to(urlparse(get_shared_folder(spark)).path)
    assert persistent_folder.exists() and not temporary_folder.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


@pytest.mark.parametrize(("keys", "is_broadcast"), [(10, True), (200_000, False)])
def test_lookup_side_is_broadcast_only_within_size_threshold(
    spark, setting, keys, is_broadcast
):
    setting("spark.sql.autoBroadcastJoinThreshold", "50k")
    df = spark.range(200_000).withColumn("key", F.col("id") % keys)
    joined_df = df.join(prepare_lookup_side(df.groupBy("key").count()), "key")
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast


@pytest.mark.parametrize(("batch_size", "is_shuffled"), [(10, False), (100_000, True)])
def test_filter_new_rows_avoids_shuffle_for_small_batch(
    spark, setting, batch_size, is_shuffled
):
    setting("spark.sql.autoBroadcastJoinThreshold", "50k")
    new_df = filter_new_rows(spark.range(-3, batch_size), spark.range(200_000), ["id"])
    assert ("Exchange hashpartitioning" in get_physical_plan(new_df)) == is_shuffled
    assert collect_tuples(new_df) == [(-1,), (-2,), (-3,)]
