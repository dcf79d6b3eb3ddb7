import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from doorstep.llm.jaccard import (
    count_links,
    drop_near_duplicates,
    find_similar_pairs,
    group_near_duplicates,
)
from doorstep.llm.prefixes import ShingleSets, SimilarityConfig, compute_signatures
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    random_text,
    random_words,
    table,
    with_conflicting_columns,
)

MOSTLY_FREQUENT = SimilarityConfig(combination=3, frequent_from=(2, 8), sketch_bits=16)


def reference_shingles(text: str | None, width: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(
    shingle_sets: dict, threshold_percent: int = 75
) -> set[tuple]:
    pairs = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(sorted(shingle_sets), 2)
    )
    pairs = (
        (a, b, overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        for a, b, overlap in pairs
    )
    return {
        pair
        for pair in pairs
        if pair[2] and 100 * pair[2] >= threshold_percent * pair[3]
    }


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(12)
    cluster_text, boilerplate, long_text = (
        random_text(rng, size) for size in (100, 60, 20_000)
    )
    chain_words = random_words(rng, 140)
    threshold_words = random_words(rng, 12)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        long_text,
        replace_random_words(rng, long_text, 200),
    ]
    texts += [
        replace_random_words(rng, cluster_text, rng.randint(0, 4)) for _ in range(150)
    ]
    texts += [
        f"{boilerplate} {random_text(rng, rng.randint(5, 30))}" for _ in range(30)
    ]
    texts += [" ".join(chain_words[start : start + 40]) for start in range(0, 100, 4)]
    texts += [" ".join(threshold_words[:size]) for size in (6, 7, 8, 12)]
    rng.shuffle(texts)
    return list(enumerate(texts, -20))


@pytest.mark.parametrize("percent", [50, 75, 100])
@pytest.mark.parametrize("combination", [2, 3])
@pytest.mark.parametrize("classes", [[0], [1], [1, 2], [0, 1, 1, 2, 2, 2, 2, 2]])
def test_similar_sets_share_signature_with_sufficient_overlap_bound(
    percent, combination, classes
):
    rng = random.Random(13)
    words = random_words(rng, 70)
    texts = [
        " ".join(w for w in words[:size] if rng.random() < 0.9)
        for size in [*range(70)] * 3
    ]
    shingle_sets = ShingleSets(pa.array(texts), 1)
    frequency_classes = np.array(classes, np.uint8)[
        (shingle_sets.hashes >> 40) % len(classes)
    ]
    overlap_bounds = defaultdict(dict)
    config = SimilarityConfig(1, percent, combination)
    for set_index, signature, max_overlap in zip(
        *compute_signatures(shingle_sets, frequency_classes, config)
    ):
        overlap_bounds[set_index][signature] = max_overlap
    similar_pairs = brute_force_similar_pairs(
        {i: reference_shingles(text, 1) for i, text in enumerate(texts)}, percent
    )
    assert similar_pairs
    for a, b, overlap, _ in similar_pairs:
        shared_signatures = overlap_bounds[a].keys() & overlap_bounds[b].keys()
        assert any(
            min(overlap_bounds[a][key], overlap_bounds[b][key]) >= overlap
            for key in shared_signatures
        )


@pytest.mark.parametrize(
    "similarity, few_groups", [(SimilarityConfig(), 64), (MOSTLY_FREQUENT, 0)]
)
def test_connected_components_match_brute_force(
    spark, rows, monkeypatch, similarity, few_groups
):
    monkeypatch.setattr("doorstep.llm.jaccard._FEW_GROUPS", few_groups)
    shingle_sets = {doc_id: reference_shingles(text) for doc_id, text in rows}
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b, *_ in brute_force_similar_pairs(shingle_sets):
        min_id, max_id = sorted((component_ids[a], component_ids[b]))
        component_ids = {
            doc_id: min_id if old_id == max_id else old_id
            for doc_id, old_id in component_ids.items()
        }
    expected = [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id, _ in [*rows, rows[0]]
    ]
    docs_df = table(spark, [*rows, rows[0], (None, "one")])
    components_df = group_near_duplicates(
        with_conflicting_columns(docs_df, "size", "set_id", "component"), similarity
    )
    assert Counter(row[:3] for row in components_df.collect()) == Counter(
        [*expected, (None, 1, None)]
    )


def test_finds_all_similar_pairs_of_distinct_sets(spark, rows):
    first_id_by_set = {
        reference_shingles(text): doc_id
        for doc_id, text in reversed(rows)
        if reference_shingles(text)
    }
    pairs_df, members_df = find_similar_pairs(table(spark, rows), MOSTLY_FREQUENT)
    assert Counter(pairs_df.collect()) == Counter(
        brute_force_similar_pairs(
            {doc_id: shingles for shingles, doc_id in first_id_by_set.items()}
        )
    )
    set_ids = {
        doc_id: first_id_by_set.get(reference_shingles(text), doc_id)
        for doc_id, text in rows
    }
    assert {row.doc_id: row.set_id for row in members_df.collect()} == set_ids

    doc_pairs = brute_force_similar_pairs(
        {doc_id: reference_shingles(text) for doc_id, text in rows}
    )
    degrees = Counter(doc_id for pair in doc_pairs for doc_id in pair[:2])
    link_counts = {
        row.doc_id: row.n_links for row in count_links(pairs_df, members_df).collect()
    }
    assert link_counts == {doc_id: degrees[doc_id] for doc_id, _ in rows}


def test_keeps_one_row_per_component(spark):
    rows = [
        (2, "a b"),
        (1, "A  B"),
        (1, "A  B"),
        (3, None),
        (4, ""),
        (None, "a b"),
        (5, "c"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(table(spark, rows), "component_id", "beaten")
    )
    assert Counter(deduplicated_df.collect()) == Counter(
        (*row, "theirs", "theirs") for row in rows[2:]
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(table(spark, [])).collect() == []
