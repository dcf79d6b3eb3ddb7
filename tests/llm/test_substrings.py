import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doorstep.llm.jobs import audit_repeated_passages
from doorstep.llm.substrings import ReferenceBlock, SubstringDedupConfig, remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    random_text,
    plain_words,
    get_physical_plan,
    table,
    with_conflicting_columns,
)


def find_repeated_positions(
    texts: list[str | None], window_size: int
) -> list[set[int]]:
    words_per_doc = list(map(plain_words, texts))
    ngrams_per_doc = [
        list(zip(*(words[offset:] for offset in range(window_size))))
        for words in words_per_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    return [
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window_size)
        }
        for ngrams in ngrams_per_doc
    ]


def expected_rows(rows: list[tuple], window_size: int) -> Counter:
    expected = Counter()
    for (doc_id, text), removed_positions in zip(
        rows, find_repeated_positions([text for _, text in rows], window_size)
    ):
        words = plain_words(text)
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        expected[doc_id, len(words), len(removed_positions), deduped_text] += 1
    return expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=1, max_size=20), min_size=1, max_size=4),
    st.integers(1, 6),
)
def test_factors_cover_all_repeated_ngrams_across_factor_boundaries(
    strings, window_size
):
    texts = [" ".join(text) for text in strings]
    covered_positions = [set() for _ in texts]
    factors = ReferenceBlock(pa.array(texts)).long_factors(
        window_size, np.zeros(len(texts), bool)
    )
    for passage_idx, offset, length in factors.T:
        covered_positions[passage_idx].update(range(offset, offset + length))
    assert covered_positions == find_repeated_positions(texts, window_size)


@pytest.mark.parametrize(
    "repeats",
    [SubstringDedupConfig(), SubstringDedupConfig(8, 3, block_passages=40, crowd=3)],
)
def test_remove_repeats_matches_brute_force(spark, repeats):
    rng = random.Random(11)
    window_size = repeats.window
    short, exact, long = (
        random_text(rng, size)
        for size in (window_size - 1, window_size, 5 * window_size)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "ha " * window_size,
        "ho " * (window_size + 1),
        "tick tock " * 3_000,
    ]
    texts += [" ".join(rng.choices("abc", k=60)) for _ in range(20)]
    for passage in [short, exact, long] * 6:
        passage = replace_random_words(rng, passage, rng.randint(0, 1)).replace(
            " ", rng.choice([" ", "\n", " \t"])
        )
        texts.append(
            f"{random_text(rng, rng.randint(0, 50))} {passage} {random_text(rng, 9)}"
        )
    intra_doc_repeat = random_text(rng, window_size)
    texts += [
        f"{intra_doc_repeat} {random_text(rng, 20_000)} {intra_doc_repeat}",
        exact.upper(),
        random_text(rng, 99),
    ]
    rows = [
        *enumerate(texts),
        (len(texts) - 1, texts[-1]),
        (None, long),
        (None, short),
        (0, exact),
    ]
    deduped_rows = remove_repeats(table(spark, rows), repeats).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, " ".join(plain_words(r.text)))
        for r in deduped_rows
    ]
    assert Counter(actual) == expected_rows(rows, window_size)


def test_preserves_remaining_whitespace_and_extra_columns(spark):
    rows = [
        (1, " Title\n\na b c\nEnd.\n"),
        (2, "a  b\tc"),
        (3, None),
        (4, " \n"),
        (5, "a b x"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows), "spans", "row", "doc", "cut", "n_words"
    )
    deduped_rows = (
        remove_repeats(docs_df, SubstringDedupConfig(3, 2)).orderBy("doc_id").collect()
    )
    assert [row.text for row in deduped_rows] == [
        " Title\n\nEnd.\n",
        "",
        None,
        " \n",
        "a b x",
    ]
    assert deduped_rows[0][2:] == ("theirs", "theirs", "theirs", "theirs", 5, 3)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(table(spark, [])).collect() == []


def test_filter_on_counts_does_not_evaluate_udf_twice(spark):
    filtered_df = remove_repeats(table(spark, [(1, "a b")])).filter(
        "n_removed < n_words"
    )
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1


def test_audit_of_sample_data_matches_brute_force(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = expected_rows(list(zip(docs["doc_id"], docs["text"])), 35)
    expected_hashed = {
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in expected
    }
    assert Counter(audit_repeated_passages(spark, sample_dir).collect()) == Counter(
        expected_hashed
    )
