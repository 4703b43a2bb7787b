from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tallyhouse.operators.constraints import ConstraintViolation
from tallyhouse.parallel import run_in_parallel
from tallyhouse.schemas import PRODUCTS, MergeSpec, Table
from tallyhouse.sources.scratch import scratch_scope, get_shared_folder, stage
from tallyhouse.sources.store import FOLDERS_PER_MERGE, ConcurrentWriteError, TableStore
from tests.support import make_df, rows, write_parquet

TOTALS = Table("totals", "year INT, total BIGINT", partition_by="year")


def add(store, table, records):
    batch = store.begin()
    batch.append(table, make_df(store.spark, table, records))
    batch.commit()


def list_local_files(df):
    return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]


def test_batch_commit_is_atomic(spark, store):
    reader = TableStore(spark, store.location)
    batch = store.begin()
    batch.append(PRODUCTS, make_df(spark, PRODUCTS, [(1, "a")]))
    batch.append(TOTALS, make_df(spark, TOTALS, [(2020, 5)]))
    assert rows(batch.read(PRODUCTS)) == [(1, "a")]
    assert rows(reader.read(PRODUCTS)) == rows(reader.read(TOTALS)) == []
    assert len(store.unused_folders()) == 2

    batch.commit()
    assert (rows(reader.read(PRODUCTS)), rows(reader.read(TOTALS))) == (
        [(1, "a")],
        [(2020, 5)],
    )
    assert store.unused_folders() == []


def test_second_concurrent_commit_fails(store):
    first, second = store.begin(), store.begin()
    first.commit()
    with pytest.raises(ConcurrentWriteError):
        second.commit()


@pytest.mark.parametrize(
    "added",
    [
        [(2, None)],
        [(None, "b")],
        [(1, "b")],
        [(2, "a")],
        [(2, "b"), (2, "c")],
        [(2, "b"), (3, "b")],
    ],
)
def test_constraint_violation_leaves_table_unchanged(store, added):
    add(store, PRODUCTS, [(1, "a")])
    with pytest.raises(ConstraintViolation):
        add(store, PRODUCTS, added)
    assert rows(store.read(PRODUCTS)) == [(1, "a")]


def test_replace_partitions_overwrites_adds_and_clears_only_target_partitions(
    spark, store
):
    add(store, TOTALS, [(2019, 1), (2020, 2), (2021, 3)])
    snapshot_df = store.read(TOTALS)
    batch = store.begin()
    replacement_df = make_df(spark, TOTALS, [(2020, 7), (2022, 8)])
    batch.replace_partitions(TOTALS, [2020, 2021, 2022], replacement_df)
    batch.commit()

    assert rows(store.read(TOTALS)) == [(2019, 1), (2020, 7), (2022, 8)]
    unchanged_files = set(list_local_files(snapshot_df)) & set(
        list_local_files(store.read(TOTALS))
    )
    assert {path.parent.name for path in unchanged_files} == {"year=2019"}
    assert rows(snapshot_df) == [(2019, 1), (2020, 2), (2021, 3)]


def test_write_falls_back_to_output_files_when_observed_metrics_are_missing(
    store, monkeypatch
):
    monkeypatch.setattr(
        "tallyhouse.sources.parquet._is_reported", lambda observation: False
    )
    add(store, TOTALS, [(2019, 1), (2020, 2)])
    assert rows(store.read(TOTALS)) == [(2019, 1), (2020, 2)]


def test_append_and_compaction_leave_linked_source_file_unchanged(
    spark, store, tmp_path
):
    source_path = tmp_path / "products.parquet"
    write_parquet(source_path, PRODUCTS, [(7, "a")])
    original_bytes = source_path.read_bytes()
    batch = store.begin()
    batch.link(PRODUCTS, str(source_path))
    assert batch.last_key(PRODUCTS) == 7
    batch.commit()

    add(store, PRODUCTS, [(8, "b")])
    assert rows(store.read(PRODUCTS)) == [(7, "a"), (8, "b")]

    store.compact(PRODUCTS)
    assert rows(store.read(PRODUCTS)) == [(7, "a"), (8, "b")]
    assert len({path.parent for path in list_local_files(store.read(PRODUCTS))}) == 1
    assert store.begin().last_key(PRODUCTS) == 8
    assert source_path.read_bytes() == original_bytes


def test_small_batches_are_compacted_without_rewriting_large_folder(spark, store):
    merge_spec = MergeSpec(key=("id",), values=("sum(n) AS n",))
    counts_table = Table(
        "counts", "id BIGINT, n BIGINT", found_by="id", fold=merge_spec
    )
    initial_files = set(
        list_local_files(
            store.replace(counts_table, spark.range(50_000).selectExpr("id", "1 AS n"))
        )
    )
    for batch_index in range(30):
        batch = store.begin()
        batch.append(
            counts_table,
            spark.sql(f"VALUES (0, 1), ({-1 - batch_index}, 5) AS t(id, n)"),
        )
        batch.commit()
        assert len(store.latest().folders["counts"]) <= FOLDERS_PER_MERGE

    reopened_store = TableStore(spark, store.location)
    assert rows(reopened_store.read(counts_table).filter("id <= 0")) == [
        *zip(range(-30, 1), [5] * 30 + [31])
    ]
    assert initial_files < set(list_local_files(reopened_store.read(counts_table)))
    written_files = Path(store.location.removeprefix("file:")).glob(
        "counts/*/*.parquet"
    )
    assert (
        sum(pq.read_metadata(path).num_rows for path in written_files) < 50_000 + 5 * 60
    )


def test_scratch_scope_cleans_up_only_its_own_staged_files(spark):
    outside_df = stage(spark.range(3), "outside")
    with scratch_scope():
        (inside_df,) = run_in_parallel(spark, lambda: stage(spark.range(3), "inside"))
        assert all(path.exists() for path in list_local_files(inside_df))
    assert not any(path.exists() for path in list_local_files(inside_df))
    assert rows(outside_df) == [(0,), (1,), (2,)]
    shared_dir = get_shared_folder(spark).removeprefix("file:")
    assert all(path.is_relative_to(shared_dir) for path in list_local_files(outside_df))


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_sets_default_checkpoint_dir_only_if_unconfigured():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert (get_shared_folder(configured_session), checkpoint_dirs) == (
        "hdfs:///shared",
        [None],
    )
    default_session = SimpleNamespace(sparkContext=context, conf={})
    assert (
        get_shared_folder(default_session)
        == get_shared_folder(default_session)
        == checkpoint_dirs[1]
    )
