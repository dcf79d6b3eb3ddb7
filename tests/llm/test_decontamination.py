import random
import re
from collections import Counter

import numpy as np
import pytest

from doorstep.llm.decontamination import (
    HammingIndex,
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from doorstep.llm.tables import TABLE_SCHEMAS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    random_text,
    get_physical_plan,
    table,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = TABLE_SCHEMAS["benchmark"]


def weighted_shingles(words: list[str]) -> Counter:
    weights = Counter()
    for start in range(len(words) - 4):
        weights[tuple(words[start : start + 5])] += len(
            "".join(words[start : start + 5]).encode()
        )
    return weights


def find_best_window(
    doc_text: str | None, item_text: str | None
) -> tuple[int, float] | None:
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (text or "").lower()) for text in (doc_text, item_text)
    )
    item_shingles = weighted_shingles(item_words)
    best_match = None
    if not item_shingles & weighted_shingles(doc_words):
        return None
    for start in range(max(len(doc_words) - len(item_words), 0) + 1):
        window_shingles = weighted_shingles(doc_words[start : start + len(item_words)])
        similarity = (window_shingles & item_shingles).total() / (
            window_shingles | item_shingles
        ).total()
        if similarity >= 0.75 and (best_match is None or similarity > best_match[1]):
            best_match = start, similarity
    return best_match


@pytest.fixture(scope="module")
def corpus() -> tuple[list, list, Counter]:
    rng = random.Random(10)
    items = [random_text(rng, size) for size in (5, 14, 30, 30, 60, 90)]
    items += [replace_random_words(rng, items[4], 1), "la " * 12, "too short", "", None]
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 400,
        "too short",
        random_text(rng, 3_000) + " " + items[1],
    ]
    for item in items[:6] * 8:
        passage = replace_random_words(rng, item, rng.randint(0, 2)).split()[
            rng.randint(0, 3) :
        ]
        prefix, suffix = (random_text(rng, rng.choice([0, 0, 25])) for _ in range(2))
        texts.append(f"{prefix} {' '.join(passage)} {suffix}")
    texts.append("!! ".join(items[2].upper().split()))
    docs = [
        *enumerate(texts),
        (len(texts) - 1, texts[-1]),
        (None, items[3]),
        (None, "clean"),
    ]
    items = [*enumerate(items), (None, items[0])]
    matches = (
        (doc_id, item_id, find_best_window(text, item_text))
        for doc_id, text in docs
        for item_id, item_text in items
    )
    return (
        docs,
        items,
        Counter(
            (doc_id, item_id, *match) for doc_id, item_id, match in matches if match
        ),
    )


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(radius=64, blocks=64, shard_bytes=900)]
)
def test_matches_equal_brute_force_window_search(spark, corpus, matching):
    docs, items, expected = corpus
    docs = with_conflicting_columns(table(spark, docs), "item_id", "hash", "similarity")
    matches_df = find_contamination(
        docs,
        with_conflicting_columns(table(spark, items, BENCHMARK_SCHEMA), "doc_id"),
        matching,
    )
    assert (
        Counter(matches_df.select("doc_id", "item_id", "start", "similarity").collect())
        == expected
    )
    assert min(similarity for *_, similarity in expected) < 0.8


def test_radius_limits_candidate_windows(spark, corpus):
    docs, items, expected = corpus
    docs = spark.createDataFrame(docs, "doc_id bigint, text string")
    matches = find_contamination(
        docs, table(spark, items, BENCHMARK_SCHEMA), MatchConfig(radius=0)
    )
    assert "Exchange" not in get_physical_plan(matches)
    matches = set(matches.select("doc_id", "item_id", "start", "similarity").collect())
    assert {match for match in expected if match[3] == 1} <= matches and len(
        matches
    ) < len(expected)


def test_drops_only_contaminated_rows(spark, corpus):
    docs, items, _ = corpus
    docs_df = with_conflicting_columns(table(spark, docs), "text_hash", "row", "_key")
    actual = drop_contaminated(docs_df, table(spark, items, BENCHMARK_SCHEMA)).collect()
    clean_docs = [
        row
        for row in docs
        if not any(find_best_window(row[1], item) for _, item in items)
    ]
    assert Counter(actual) == Counter((*row, *["theirs"] * 3) for row in clean_docs)


@pytest.mark.parametrize("radius, blocks", [(0, 1), (3, 4), (9, 4), (19, 5)])
def test_hamming_index_finds_all_fingerprints_within_radius(radius, blocks):
    rng = random.Random(radius)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 16)))
        for _ in range(300)
    ]
    fingerprints = np.array(flip_masks, np.uint64) ^ np.uint64(rng.getrandbits(64))
    query_indices, match_indices, _ = HammingIndex(fingerprints, radius, blocks).within(
        fingerprints[:100]
    )
    expected = np.nonzero(
        np.bitwise_count(fingerprints[:100, None] ^ fingerprints) <= radius
    )
    assert np.array_equal((query_indices, match_indices), expected)


def test_empty_input_returns_no_matches(spark, corpus):
    docs, items, _ = corpus
    assert (
        find_contamination(
            table(spark, []), table(spark, items, BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    assert drop_contaminated(
        table(spark, docs), table(spark, [], BENCHMARK_SCHEMA)
    ).count() == len(docs)
