import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.support import to_multiset
from tieout.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_reshard,
    write_shards,
)


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("shards", [1, 2, 16, 17, 1000, 2**31 - 1])
def test_jump_hash_matches_reference(table, shards):
    rng = random.Random(shards)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    actual = (
        table("key long", *zip(keys)).select(jump_hash(col("key"), shards)).collect()
    )
    assert [row[0] for row in actual] == [
        reference_jump_hash(key, shards) for key in keys
    ]


def test_adding_shard_moves_proportional_share_to_new_shard_only(spark):
    moved_rows = find_rows_to_reshard(
        spark.range(17_000).toDF("doc_id"), 16, 17
    ).collect()
    assert {row.new_shard for row in moved_rows} == {16} and 880 < len(
        moved_rows
    ) < 1120


def test_slots_are_contiguous_and_independent_of_partitioning(spark, settings):
    documents = spark.range(8_000).toDF("doc_id")
    rows = assign_shards(documents, 4).collect()
    assert_contiguous_slots(rows)
    assert all(
        1850 < count < 2150 for count in Counter(row.shard for row in rows).values()
    )
    settings({"spark.sql.shuffle.partitions": "50"})
    assert to_multiset(assign_shards(documents.repartition(3), 4)) == to_multiset(rows)


def test_handles_null_keys_duplicate_keys_and_column_name_collisions(table):
    rows = [
        (key, str(n % 7), "mine", "old")
        for n, key in enumerate([None] * 30 + [5] * 30 + list(range(30)))
    ]
    documents = table("doc_id long, order string, stretch string, slot string", *rows)
    assigned = assign_shards(documents, 3, tie_break=["order"]).collect()
    assert_contiguous_slots(assigned)
    assert to_multiset(row[:3] for row in assigned) == to_multiset(
        row[:3] for row in rows
    )
    assert len({(row.doc_id, row.shard) for row in assigned}) == 31


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(300).toDF("doc_id"), 3), str(tmp_path / "shards")
    )
    for shard in range(3):
        part_files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in part_files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots))) and slots
