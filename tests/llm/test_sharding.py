from collections import Counter

import pytest
import xxhash

from doorstep.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    table,
    with_conflicting_columns,
)


def test_slot_counts_per_shard_differ_by_at_most_one():
    slot_counts = Counter(build_lookup_table(range(64)))
    assert set(slot_counts) == set(range(64)) and set(slot_counts.values()) == {
        1_024,
        1_025,
    }


def test_lookup_table_ignores_shard_order():
    assert build_lookup_table([7, 3, 3, 5], 101) == build_lookup_table([3, 5, 7], 101)


@pytest.mark.parametrize("shards, changed", [(range(33), 32), (range(1, 32), 0)])
def test_adding_or_removing_shard_remaps_few_unrelated_slots(shards, changed):
    assignments = list(zip(build_lookup_table(range(32)), build_lookup_table(shards)))
    unrelated_moves = sum(
        old != new and changed not in (old, new) for old, new in assignments
    )
    assert unrelated_moves < 0.01 * len(assignments)


@pytest.mark.parametrize(
    "shards, slots", [([1], 100), ([], 7), (range(8), 7), ([1], 2**31 - 1)]
)
def test_invalid_lookup_table_arguments_raise(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_assigns_shards_from_lookup_table_without_shuffle(spark):
    sharded_df = assign_shards(spark.range(500).toDF("doc_id"), range(5), slots=503)
    assert "BroadcastHashJoin" in get_physical_plan(sharded_df)
    assert not any(
        node in get_physical_plan(sharded_df)
        for node in ("hashpartitioning", "Python", "RDD")
    )
    lookup_table = build_lookup_table(range(5), 503)
    slots = [
        xxhash.xxh64_digest(doc_id.to_bytes(8, "little"), 42) for doc_id in range(500)
    ]
    slots = [int.from_bytes(digest, signed=True) % 503 for digest in slots]
    assert sorted(sharded_df.collect()) == [
        (doc_id, slot, lookup_table[slot]) for doc_id, slot in enumerate(slots)
    ]


def test_written_shards_contain_all_rows(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "no id")] * 3, *[(1, "hot key")] * 50]
    docs_df = with_conflicting_columns(table(spark, rows), "slot", "shard", "pos")
    written_rows = write_shards(
        assign_shards(docs_df, range(4), slots=401), str(tmp_path / "out")
    ).collect()
    assert Counter((row.doc_id, row.text) for row in written_rows) == Counter(rows)
    assert len({(row.doc_id, row.shard, row.pos) for row in written_rows}) == len(
        dict(rows)
    )
    assert {f"shard={row.shard}" for row in written_rows} == {
        p.name for p in tmp_path.glob("out/shard*")
    }


def test_empty_input_returns_no_shards(spark, tmp_path):
    sharded_df = assign_shards(table(spark, []), range(4), slots=401)
    assert write_shards(sharded_df, str(tmp_path / "out")).collect() == []
