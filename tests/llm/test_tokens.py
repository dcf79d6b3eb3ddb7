import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from doorstep.llm.jobs import COUNTING_TOKENIZER, PACKING_TOKENIZER
from doorstep.llm.tokens import (
    count_tokens,
    cut_into_pieces,
    resolve_tokenizer_path,
    find_single_token_strings,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    table,
    with_conflicting_columns,
)

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER, PACKING_TOKENIZER]
)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(4)
    fragments = [
        *"   \n\t\r\x0b\x1c\u00a0\u0085\u1680\u2003\u205f\u3000\u0301'.Σ🙂À",
        "the",
        "'s",
        "12",
    ]
    fragments += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(1_500)
    ]
    texts = [*EDGE_CASE_TEXTS, random_text(rng, 30_000), *fuzzed_texts]
    return [*enumerate(texts), (3, texts[3]), (None, "without an id")]


def reference_token_ids(tokenizer_name: str, rows: list[tuple]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]


@parametrize_tokenizers
def test_token_counts_match_reference_tokenizer(spark, rows, name):
    counts_df = count_tokens(
        with_conflicting_columns(table(spark, rows), "n_tokens"),
        resolve_tokenizer_path(name),
    )
    byte_sizes = [(doc_id, len((text or "").encode())) for doc_id, text in rows]
    expected = [
        (*id_and_size, len(token_ids))
        for id_and_size, token_ids in zip(byte_sizes, reference_token_ids(name, rows))
    ]
    assert Counter(map(tuple, counts_df.collect())) == Counter(expected)


@parametrize_tokenizers
def test_pieces_match_chunked_reference_token_ids(spark, rows, name):
    pieces_df = cut_into_pieces(
        with_conflicting_columns(table(spark, rows), "ids"),
        resolve_tokenizer_path(name),
        16,
        7,
    )
    expected = Counter()
    for (doc_id, _), token_ids in zip(rows, reference_token_ids(name, rows)):
        token_ids = np.array([*token_ids, 7], "<u4")
        for piece_idx, start in enumerate(range(0, len(token_ids), 16)):
            chunk = token_ids[start : start + 16]
            expected[doc_id, piece_idx, start, len(chunk), chunk.tobytes()] += 1
    assert Counter(map(tuple, pieces_df.collect())) == expected


def test_vocab_entry_unreachable_by_merges_is_not_single_token(spark, tmp_path):
    vocabulary = {"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4, "abc": 5}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("a", "b"), ("b", "c"), ("a", "bc")]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.enable_truncation(1)
    tokenizer.save(path := str(tmp_path / "tiny.json"))
    assert find_single_token_strings(tokenizer) == set(vocabulary) - {"abc"}
    assert count_tokens(table(spark, [(1, "abc bc")]), path).first().n_tokens == 3


def test_rejects_tokenizer_that_merges_across_whitespace(spark, tmp_path):
    Tokenizer(models.BPE({"s": 0, " ": 1, "s ": 2}, [("s", " ")])).save(
        str(tmp_path / "t.json")
    )
    with pytest.raises(ValueError, match="white space"):
        count_tokens(table(spark, []), str(tmp_path / "t.json"))


@pytest.mark.parametrize("operator", [count_tokens, cut_into_pieces])
def test_handles_empty_input_and_null_text(spark, operator):
    assert (
        operator(table(spark, []), resolve_tokenizer_path(COUNTING_TOKENIZER)).collect()
        == []
    )
    assert (
        operator(
            table(spark, [(1, None)]), resolve_tokenizer_path(COUNTING_TOKENIZER)
        ).count()
        == 1
    )
