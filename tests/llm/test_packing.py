import random
import zlib
from collections import Counter, defaultdict
from math import ceil

import pytest
from hypothesis import given
from hypothesis import strategies as st

from doorstep.llm.jobs import PACKING_TOKENIZER, plan_sequences
from doorstep.llm.packing import assemble_sequences, pack_best_fit, pack_pieces
from doorstep.llm.tokens import cut_into_pieces, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    table,
    with_conflicting_columns,
)

PIECES_SCHEMA = "doc_id bigint, length bigint"


def check_sequence_lengths(rows: list, capacity: int) -> list[int]:
    """Assert that sequences are contiguous and within capacity, and return their lengths."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length or 0
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


@given(st.lists(st.integers(0, 10), max_size=40))
def test_best_fit_selects_fullest_bin_with_capacity(lengths):
    bin_loads = {}
    for length, bin_id, offset in zip(
        lengths, *pack_best_fit(lengths, 10), strict=True
    ):
        candidate_loads = [load for load in bin_loads.values() if load + length <= 10]
        assert (bin_id in bin_loads) == bool(candidate_loads)
        assert offset == bin_loads.get(bin_id, 0) == max(candidate_loads, default=0)
        bin_loads[bin_id] = offset + length


def test_packing_across_groups_is_near_optimal(spark):
    rng = random.Random(5)
    rows = [
        (doc_id, min(int(rng.expovariate(1 / 25)) + 1, 100)) for doc_id in range(3_000)
    ]
    rows += [rows[0], (None, 100), (-1, None), (-2, 0)]
    pieces_df = with_conflicting_columns(
        table(spark, rows, PIECES_SCHEMA), "item", "row", "fill", "offset"
    )
    packed_rows = pack_pieces(pieces_df, capacity=100, group_size=300).collect()
    assert Counter((row.doc_id, row.length) for row in packed_rows) == Counter(rows)
    assert {(row.item, row.row, row.fill) for row in packed_rows} == {("theirs",) * 3}
    sequence_lengths = check_sequence_lengths(packed_rows, 100)
    assert len(sequence_lengths) <= 1.01 * ceil(sum(sequence_lengths) / 100)


def test_underfilled_sequences_are_merged_hierarchically(spark):
    pieces_df = table(spark, [(doc_id, 1) for doc_id in range(200)], PIECES_SCHEMA)
    assert check_sequence_lengths(
        pack_pieces(pieces_df, capacity=200, group_size=6).collect(), 200
    ) == [200]


def test_merging_terminates_when_no_pieces_fit_together(spark):
    pieces_df = table(spark, [(doc_id, 6) for doc_id in range(30)], PIECES_SCHEMA)
    assert (
        check_sequence_lengths(
            pack_pieces(pieces_df, capacity=10, group_size=4).collect(), 10
        )
        == [6] * 30
    )


def test_assembled_sequences_contain_pieces_at_planned_offsets(spark):
    docs_df = table(
        spark, list(enumerate([*EDGE_CASE_TEXTS, random_text(random.Random(6), 500)]))
    )
    packed_df = pack_pieces(
        cut_into_pieces(docs_df, resolve_tokenizer_path(PACKING_TOKENIZER), 64), 64
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    checksums = {
        row[:2]: row.ids_crc32 for row in plan_sequences(docs_df, 64).collect()
    }
    for row in packed_df.collect():
        token_bytes = sequences[row.sequence_id][
            4 * row.offset : 4 * (row.offset + row.length)
        ]
        assert token_bytes == row.ids and zlib.crc32(token_bytes) == checksums.pop(
            (row.doc_id, row.piece)
        )
    assert not checksums


def test_empty_input_returns_no_sequences(spark):
    assert pack_pieces(table(spark, [], PIECES_SCHEMA)).collect() == []


def test_piece_exceeding_capacity_raises():
    with pytest.raises(ValueError, match="does not fit"):
        pack_best_fit([11], 10)
