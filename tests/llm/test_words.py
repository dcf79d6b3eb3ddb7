import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from doorstep import files
from doorstep.llm.tables import workspace
from doorstep.llm.words import Words, lookup_sorted_hashes, split_batches
from tests.llm.corpus import plain_words

texts = st.lists(st.none() | st.text("ab é\t\n\x00\u00a0🙂", max_size=40), max_size=6)


@settings(deadline=None)
@given(texts)
def test_splits_words_on_ascii_whitespace(values):
    words = Words.verbatim(pa.array(["sliced away", *values], pa.string())[1:])
    assert words.counts.tolist() == [len(plain_words(text)) for text in values]
    assert words.strings().to_pylist() == [
        word for text in values for word in plain_words(text)
    ]


@settings(deadline=None)
@given(texts, st.integers(1, 4))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(values, ngram_size):
    hashes = (
        Words.verbatim(pa.array(values, pa.string())).run_hashes(ngram_size).tolist()
    )
    words_per_doc = map(plain_words, values)
    ngrams = [
        tuple(words[start : start + ngram_size])
        for words in words_per_doc
        for start in range(len(words))
    ]
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


def test_long_word_hashes_depend_on_byte_order():
    a, b = "a" * 8, "b" * 8
    hashes = Words.verbatim(
        pa.array([f"{a}{a}{b} {a}{b}{a} {b}{a}{a} {a}{a}{b}"])
    ).hashes()
    assert len(set(hashes)) == 3 and hashes[0] == hashes[3]


def test_normalization_folds_case_and_strips_punctuation():
    words = Words.folded(pa.array(["«Straße», STRASSE!! it’s—ÉTÉ_42"]))
    assert words.strings().to_pylist() == ["strasse", "strasse", "it", "s", "été", "42"]


def test_split_batches_keeps_rows_intact():
    values = ["abc", None, "x" * 50, "", "defg", "hi"]
    batches = list(split_batches([pa.record_batch({"text": values})], size=4))
    assert len(batches) > 1
    assert [text for batch in batches for text in batch["text"].to_pylist()] == values


def test_hash_lookup_handles_empty_and_non_empty_arrays():
    hashes = np.array([5, 2**64 - 1, 7], np.uint64)
    assert [
        indices.tolist() for indices in lookup_sorted_hashes(hashes[:0], hashes)
    ] == [[], []]
    assert [
        indices.tolist() for indices in lookup_sorted_hashes(hashes[:2], hashes[::-1])
    ] == [[1, 2], [1, 0]]


def test_workspace_deletes_tables_and_restores_config_on_exit(spark):
    original_setting = spark.conf.get(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    )
    with workspace(spark) as stage:
        paths = stage(spark.range(5)).inputFiles()
        assert all(map(files.exists, paths))
    assert not any(map(files.exists, paths))
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == original_setting
    )
