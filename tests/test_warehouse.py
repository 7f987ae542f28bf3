"""Tests for atomic multi-table commits and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from remitscope.session import run_concurrently
from remitscope.sources import scratch
from remitscope.sources.tables import Tables
from remitscope.sources.warehouse import Warehouse
from tests.comparing import collect_rows


def ids(df):
    return sorted(row_id for (row_id,) in collect_rows(df, "id"))


def test_failed_draft_leaves_tables_unchanged(spark, warehouse):
    with warehouse.draft() as draft:
        draft.write_all({"a": spark.range(1), "b": spark.range(2)})
    with pytest.raises(RuntimeError), warehouse.draft() as draft:
        draft.write("a", spark.range(5))
        draft.append("b", spark.range(5))
        assert ids(warehouse.read("a")) == [0]
        raise RuntimeError("stopped")
    assert (ids(warehouse.read("a")), ids(warehouse.read("b"))) == ([0], [0, 1])


def test_readers_have_snapshot_isolation(spark, warehouse):
    with warehouse.draft() as draft:
        draft.write("a", spark.range(1))
    tables = Tables(spark, warehouse.location)
    with warehouse.draft() as draft:
        draft.write("a", spark.range(3))
    assert (ids(tables.read("a")), ids(warehouse.read("a"))) == ([0], [0, 1, 2])


def test_rejects_conflicting_concurrent_commit(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.draft() as stale_draft:
        stale_draft.write("a", spark.range(1))
        with warehouse.draft() as concurrent_draft:
            concurrent_draft.write("a", spark.range(2))
    assert ids(warehouse.read("a")) == [0, 1]


def test_partitions_are_read_and_overwritten_independently(spark, warehouse):
    with warehouse.draft() as draft:
        for partition in range(3):
            draft.append(
                "a", spark.range(10 * partition, 10 * partition + 10), partition
            )
    unchanged_files = {
        file for n in (0, 2) for file in warehouse.snapshot().read("a", n).inputFiles()
    }
    with warehouse.draft() as draft:
        draft.leave_out("a", 1)
        draft.append("a", spark.range(15, 17), 1)
    snapshot = warehouse.snapshot()
    assert ids(snapshot.read("a", 1)) == [15, 16]
    assert ids(snapshot.read("a", 7)) == []
    assert snapshot.read("a").columns == ["id"]
    assert unchanged_files < set(snapshot.read("a").inputFiles())


def test_amendments_apply_in_order_without_rewriting_base_files(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "a name with spaces"))
    with warehouse.draft() as draft:
        base_files = set(
            draft.write("a", spark.range(0, 40, numPartitions=4)).inputFiles()
        )
    expected = set(range(40))
    for delete_range, insert_range in [
        ((5, 15), (90, 92)),
        ((39, 91), (0, 0)),
        ((0, 9), (3, 7)),
    ]:
        with warehouse.draft() as draft:
            draft.amend("a", spark.range(*delete_range), spark.range(*insert_range))
        expected = expected - set(range(*delete_range)) | set(range(*insert_range))
        assert ids(warehouse.read("a")) == sorted(expected)
        assert base_files < set(warehouse.read("a").inputFiles())

    stamp_before_compaction = warehouse.snapshot().stamp("a")
    with warehouse.draft() as draft:
        draft.compact("a")
    assert ids(warehouse.snapshot().unamended("a")) == sorted(expected)
    assert warehouse.snapshot().stamp("a") == stamp_before_compaction


@pytest.mark.parametrize("limit", [0, 3, 5])
def test_append_where_writes_matching_rows_and_returns_unmatched(
    spark, warehouse, limit
):
    with warehouse.draft() as draft:
        draft.declare("a", spark.range(0).schema)
        input_df = spark.range(5).withColumn("note", F.lit("extra"))
        unmatched_df = draft.append_where("a", input_df, F.col("id") < limit)
    assert collect_rows(warehouse.read("a").orderBy("id")) == [
        (n,) for n in range(limit)
    ]
    assert collect_rows(unmatched_df.orderBy("id")) == [
        (n, "extra") for n in range(limit, 5)
    ]


def test_append_rejects_schema_mismatch(spark, warehouse):
    with pytest.raises(ValueError, match="holds"), warehouse.draft() as draft:
        draft.append("a", spark.range(1))
        draft.append("a", spark.range(1).selectExpr("string(id) AS id"))


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(KeyError, match="missing"):
        warehouse.read("missing")


def test_materialize_writes_to_shared_directory(spark):
    shared_dir = Path(
        spark.sparkContext.getCheckpointDir().removeprefix("file:")
    ).parent
    materialized_df = scratch.materialize(spark.range(3))
    assert ids(materialized_df) == [0, 1, 2]
    assert all(str(shared_dir) in path for path in materialized_df.inputFiles())


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def exists(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    unscoped_df = scratch.materialize(spark.range(1))
    with scratch.scratch_scope(spark):
        (scoped_df,) = run_concurrently(
            spark, [lambda: scratch.materialize(spark.range(1))]
        )
        assert exists(scoped_df)
    assert exists(unscoped_df) and not exists(scoped_df)


def test_loop_state_retains_only_latest_table(spark):
    with scratch.scratch_scope(spark):
        loop_state, df = scratch.LoopState(), spark.range(3)
        for _ in range(4):
            df = loop_state.replace(df.selectExpr("id + 1 AS id"))
        assert ids(df) == [4, 5, 6]
        assert (
            len(list(Path(urlparse(df.inputFiles()[0]).path).parents[2].iterdir())) == 1
        )


def test_scratch_location_requires_shared_directory_on_cluster():
    spark_context = SimpleNamespace(
        applicationId="a", master="yarn", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_location(
            SimpleNamespace(conf={}, sparkContext=spark_context), "step"
        )
