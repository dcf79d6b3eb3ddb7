"""The documents here, and the insult in the toxic ones, are made up for the test."""

import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from doorstep import cli
from doorstep.llm.jobs import PACKING_TOKENIZER
from doorstep.llm.tables import TABLE_SCHEMAS, read_table, materialize, table_path
from doorstep.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    random_text,
    table,
    with_conflicting_columns,
)

CONFLICTING_COLUMNS = (
    "row",
    "score",
    "rows",
    "n_words",
    "n_removed",
    "text_hash",
    "length",
    "_key",
    "a.b",
)


def write_corpus(spark, folder, **rows_by_table) -> str:
    for name in ("documents", "labels", "benchmark"):
        table(spark, rows_by_table.get(name, []), TABLE_SCHEMAS[name]).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def test_each_stage_removes_only_targeted_documents(spark, tmp_path):
    rng = random.Random(14)
    benchmark_text = random_text(rng, 20)
    passage = random_text(rng, 60)
    texts = dict(
        enumerate([random_text(rng, 100) for _ in range(100)] + EDGE_CASE_TEXTS)
    )
    toxic_texts = {
        doc_id: f"{random_text(rng, 50)} gribbet gribbet" for doc_id in range(200, 230)
    }
    texts |= toxic_texts | {
        300: texts[0],
        301: replace_random_words(rng, texts[1], 1),
        400: passage,
    }
    texts |= {
        401: f"{random_text(rng, 70)} {passage}",
        500: f"{random_text(rng, 70)} {benchmark_text}",
    }
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=[
            (doc_id, text, None, "test", len(text or ""))
            for doc_id, text in texts.items()
        ],
        labels=[
            (doc_id, 1, int(doc_id in toxic_texts)) for doc_id in texts if doc_id < 225
        ],
        benchmark=[(1, benchmark_text)],
    )

    docs_df, expected_ids = read_table(spark, data_dir, "documents"), set(texts)
    input_dtypes = docs_df.dtypes
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [set(toxic_texts), {300, 301}, {400}, {500}]
    ):
        docs_df, expected_ids = (
            materialize(stage(spark, docs_df, data_dir)),
            expected_ids - removed_ids,
        )
        rows_by_id = {row.doc_id: row for row in docs_df.collect()}
        assert docs_df.dtypes == input_dtypes and set(rows_by_id) == expected_ids
    assert {
        doc_id for doc_id, row in rows_by_id.items() if row.text != texts[doc_id]
    } == {401}
    assert rows_by_id[401].text + passage == texts[401] and rows_by_id[
        401
    ].n_chars == len(rows_by_id[401].text)
    _, packing_stage = corpus_pipeline.STAGES[-1]
    assert {
        row.doc_id for row in packing_stage(spark, docs_df, data_dir).collect()
    } == expected_ids


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).collect() == []


def test_publish_packs_retained_texts_and_reruns_on_benchmark_change(spark, tmp_path):
    rng = random.Random(16)
    texts = [random_text(rng, size) for size in (60, 40, 20)]
    documents = [
        (doc_id, text, "en", "test", len(text))
        for doc_id, text in enumerate([*texts, texts[0]])
    ]
    data_dir = write_corpus(spark, tmp_path, documents=documents)
    output_dir = tmp_path / "out"
    encode = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER)).encode
    token_ids = [[*encode(text, add_special_tokens=False).ids, 0] for text in texts]

    (sequence,) = corpus_pipeline.publish_sequences(
        spark, data_dir, output_dir=str(output_dir)
    ).collect()
    assert sequence.doc_ids == [0, 1, 2] and np.frombuffer(
        sequence.ids, "<u4"
    ).tolist() == sum(token_ids, [])

    benchmark_df = table(spark, [(1, texts[2])], TABLE_SCHEMAS["benchmark"])
    benchmark_df.write.parquet(table_path(data_dir, "benchmark"), mode="append")
    options = [f"--output-dir={output_dir}", f"--result={tmp_path}/result"]
    cli.main(["publish_sequences", data_dir, *options], [corpus_pipeline])
    assert pq.read_table(tmp_path / "result")["doc_ids"].to_pylist() == [[0, 1]]
    version_counts = Counter(
        version_dir.parent.name for version_dir in output_dir.glob("*/v*")
    )
    reused_stage_counts = dict.fromkeys(
        ["toxicity", "near_duplicates", "substring_dedup"], 1
    )
    assert version_counts == reused_stage_counts | {
        "decontamination": 2,
        "sequences": 2,
    }


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory) -> tuple:
    """Return edge-case rows by name, their DataFrame with conflicting columns, and the data directory."""
    rng = random.Random(15)
    benchmark_text = random_text(rng, 20)
    duplicate_text = random_text(rng, 50)
    rows = {
        f"odd {doc_id}": (doc_id, text, None, None, None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }
    rows |= {
        "all null": (None, None, None, None, None),
        "long": (20, random_text(rng, 30_000), "en", None, 1),
        "repeated": (21, duplicate_text, "en", "test", len(duplicate_text)),
        "repeated again": (21, duplicate_text, "en", "test", len(duplicate_text)),
        "leak without id": (None, benchmark_text, None, "test", None),
    }
    data_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("odd"),
        labels=[(None, 1, 1), (20, None, None), (21, None, 0), (21, None, 0)],
        benchmark=[(None, benchmark_text), (None, benchmark_text), (1, None), (2, "")],
    )
    docs_df = with_conflicting_columns(
        table(spark, list(rows.values()), TABLE_SCHEMAS["documents"]),
        *CONFLICTING_COLUMNS,
    )
    return rows, materialize(docs_df), data_dir


@pytest.mark.parametrize(
    "name, gone",
    [
        ("toxicity", []),
        ("near_duplicates", ["repeated again"]),
        ("substring_dedup", ["repeated", "repeated again"]),
        ("decontamination", ["leak without id"]),
    ],
)
def test_filter_stage_preserves_edge_case_rows_and_extra_columns(
    spark, odd_corpus, name, gone
):
    rows, docs_df, data_dir = odd_corpus
    filtered_df = materialize(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir)
    )
    expected = (
        row + ("theirs",) * len(CONFLICTING_COLUMNS)
        for key, row in rows.items()
        if key not in gone
    )
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter(filtered_df.collect()) == Counter(expected)


def test_packs_all_edge_case_rows(spark, odd_corpus):
    rows, docs_df, data_dir = odd_corpus
    pieces = corpus_pipeline.pack_into_sequences(spark, docs_df, data_dir).collect()
    first_piece_counts = Counter(piece.doc_id for piece in pieces if piece.piece == 0)
    assert first_piece_counts == Counter(row[0] for row in rows.values()) and len(
        pieces
    ) > len(rows)
    assert [piece.length for piece in pieces if piece.doc_id in (0, 1, 2)] == [1, 1, 1]
    assert all(piece.offset + piece.length <= 2_048 for piece in pieces)
