import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.sharding import (
    KEY_RANGES_PER_PARTITION,
    fisher_yates,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    read_stored_columns,
    with_clashing_columns,
)
from tests.support import get_physical_plan, rows


def assert_balanced_and_contiguous(result, num_shards, total_rows):
    positions = rows(result, "shard", "slot")
    sizes = [
        sum(shard == shard_id for shard, _ in positions)
        for shard_id in range(num_shards)
    ]
    assert sum(sizes) == total_rows and max(sizes) - min(sizes) <= 1
    assert positions == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]


def test_fisher_yates_permutations_are_uniform(spark):
    permutations_df = spark.range(12_000).select(fisher_yates(F.lit(4), F.col("id")))
    counts = Counter(tuple(permutation) for (permutation,) in rows(permutations_df))
    assert len(counts) == 24
    assert sum((count - 500) ** 2 / 500 for count in counts.values()) < 50


def test_order_is_random_and_depends_on_seed_but_not_partitioning(spark):
    docs_df = spark.range(3001).selectExpr(
        "id AS doc_id", "IF(id < 1000, 'copy', string(id)) AS text"
    )

    def collect_assignments(df, seed):
        return rows(
            shuffle_into_shards(df, 7, seed, bucket_rows=50), "shard", "slot", "doc_id"
        )

    assignments = collect_assignments(docs_df, 1)
    assert (
        assignments
        == collect_assignments(docs_df.repartition(5), 1)
        != collect_assignments(docs_df, 2)
    )
    assert (
        abs(np.corrcoef([doc_id for *_, doc_id in assignments], range(3001))[0, 1])
        < 0.06
    )
    duplicates_per_shard = Counter(
        shard for shard, _, doc_id in assignments if doc_id < 1000
    )
    assert max(duplicates_per_shard.values()) < 180


def test_duplicate_rows_are_distributed_across_shards_and_tasks(spark, as_if_large):
    docs_df = spark.range(3000).selectExpr(
        "IF(id < 1000, NULL, id) AS doc_id", "'same' AS text"
    )
    sharded_df = shuffle_into_shards(docs_df, 10, bucket_rows=20).withColumn(
        "task", F.spark_partition_id()
    )
    assert_balanced_and_contiguous(sharded_df, 10, 3000)
    shards, tasks = zip(*rows(sharded_df.filter("doc_id IS NULL"), "shard", "task"))
    assert max(Counter(shards).values()) < 140 and max(Counter(tasks).values()) < 500


def test_sharding_uses_one_shuffle_and_limits_shards_per_task(spark, configure):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    )
    docs_df = spark.range(20_000).selectExpr("id AS doc_id", "string(id) AS text")
    sharded_df = shuffle_into_shards(docs_df, 200, bucket_rows=4)
    assert len(re.findall(r"hashpartitioning\(", get_physical_plan(sharded_df))) == 1
    file_count = sharded_df.select(F.spark_partition_id(), "shard").distinct().count()
    assert file_count <= 8 * KEY_RANGES_PER_PARTITION + 200


def test_sample_round_trips_through_shards(spark, sample_dir, tmp_path):
    manifest = queries.shuffled_shards(
        spark, sample_dir, str(tmp_path / "shards")
    ).toArrow()
    texts = read_stored_columns(sample_dir, "documents", "doc_id", "text")
    assert rows(manifest, "doc_id", "size", "text_crc32") == sorted(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts
    )
    assert_balanced_and_contiguous(manifest, 16, len(texts))
    for path in (tmp_path / "shards").glob("shard=*/*.parquet"):
        slots = pq.read_table(path)["slot"].to_pylist()
        assert slots == sorted(slots)


@pytest.mark.parametrize("shards", [3, 500])
def test_every_edge_case_row_is_assigned_a_slot(spark, shards):
    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 300_000,
        *[(None, None)] * 2,
        *[(7, "repeated")] * 100,
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, texts), "SHARD", "bucket", "position", "count"
    )
    sharded_df = shuffle_into_shards(docs_df, shards, bucket_rows=4)
    assert "Python" not in get_physical_plan(
        sharded_df
    ) and "Arrow" not in get_physical_plan(sharded_df)
    assert_balanced_and_contiguous(sharded_df, shards, len(texts))
    assert_columns_preserved(sharded_df, "bucket", "position", "count")


@pytest.mark.usefixtures("as_if_large", "losing_shuffle_output")
def test_rows_are_written_exactly_once_when_tasks_are_recomputed(spark, tmp_path):
    docs_df = spark.range(3000).selectExpr(
        "greatest(id, 1000) AS doc_id", "'same' AS text", "id"
    )
    written_df = write_shards(docs_df.repartition(4), str(tmp_path / "shards"), 5)
    assert_balanced_and_contiguous(written_df, 5, 3000)
    assert rows(written_df, "id") == [*zip(range(3000))]


def test_empty_input(spark, tmp_path):
    assert (
        rows(write_shards(make_documents_df(spark, []), str(tmp_path / "shards"), 4))
        == []
    )
