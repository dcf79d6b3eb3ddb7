import random
from collections import Counter

import pytest
import xxhash

from doorstep.llm.fingerprints import find_neighbours, simhash, with_neighbour_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    random_text,
    plain_words,
    get_physical_plan,
    table,
    with_conflicting_columns,
)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    bit_weights = [0] * 64
    for word in set(plain_words((text or "").lower())):
        word_hash = xxhash.xxh64_intdigest(word.encode(), seed=42)
        weight = min(len(word.encode()), 16)
        for bit in range(64):
            bit_weights[bit] += weight if word_hash >> bit & 1 else -weight
    return to_signed_int64(sum(1 << bit for bit in range(64) if bit_weights[bit] > 0))


def test_simhash_matches_reference_implementation(spark):
    rng = random.Random(1)
    original = random_text(rng, 400)
    texts = [
        original,
        replace_random_words(rng, original, 4),
        random_text(rng, 20_000),
        "tie vot",
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (0, original), (None, "without an id")]
    fingerprints_df = simhash(
        with_conflicting_columns(
            table(spark, rows), "term", "hash", "weight", "fingerprint"
        )
    )
    assert "Python" not in get_physical_plan(fingerprints_df)
    actual = dict(fingerprints_df.collect())
    assert actual == {doc_id: reference_simhash(text) for doc_id, text in rows}
    assert distance(actual[0], actual[1]) < 10 < 20 < distance(actual[0], actual[2])


@pytest.mark.parametrize("radius, blocks, slice_size", [(3, 6, 1_024), (5, 7, 4)])
def test_finds_each_neighbour_exactly_once(spark, radius, blocks, slice_size):
    rng = random.Random(2)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(240)
    )
    fingerprints = [to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks]
    fingerprints_df = table(
        spark, [(value,) for value in [*fingerprints, None]], "fingerprint bigint"
    )
    rows = find_neighbours(fingerprints_df, radius, blocks, slice_size).collect()
    expected = {
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if 0 < distance(a, b) <= radius
    }
    assert Counter(
        (fingerprint, neighbour)
        for fingerprint, neighbours in rows
        for neighbour in neighbours
    ) == Counter(expected)


def test_counts_exact_and_near_duplicates_separately(spark):
    rows = [(1, 0), (2, 0), (3, 0b111), (4, 0b1111), (5, -1)]
    fingerprints_df = table(spark, rows, "doc_id bigint, fingerprint bigint")
    counts = sorted(
        with_neighbour_counts(
            with_conflicting_columns(fingerprints_df, "n_near", "_key", "row")
        ).collect()
    )
    assert [row[:4] for row in counts] == [(*row, "theirs", "theirs") for row in rows]
    assert [(row.n_equal, row.n_near) for row in counts] == [
        (1, 1),
        (1, 1),
        (0, 2),
        (0, 1),
        (0, 0),
    ]


def test_empty_input_returns_no_fingerprints(spark):
    assert with_neighbour_counts(simhash(table(spark, []))).collect() == []


def test_rejects_too_few_blocks(spark):
    with pytest.raises(ValueError, match="more blocks"):
        find_neighbours(table(spark, [], "fingerprint bigint"), radius=4, blocks=4)
