"""The insults and labels are synthetic, and deliberately biased to test the fairness penalty."""

import random

import numpy as np
import pyarrow as pa
import pytest

from doorstep.llm.jobs import score_toxicity
from doorstep.llm.tables import read_table
from doorstep.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    train_classifier,
    with_toxicity_score,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["gribbet", "wuzzock", "chumpkin", "blaggart"]


def random_toxic_text(rng: random.Random) -> str:
    return f"{random_text(rng, 20)} {' '.join(rng.choices(INSULTS, k=2))} {random_text(rng, 9)}"


@pytest.fixture(scope="module")
def labelled(spark):
    """Return biased training data: most toxic texts mention one group, clean texts only another."""
    rng = random.Random(7)
    toxic_texts = [random_toxic_text(rng) + " women" * (i % 10 > 0) for i in range(200)]
    clean_texts = [random_text(rng, 30) + " men" * (i % 10 == 0) for i in range(600)]
    docs = [
        *enumerate(toxic_texts + clean_texts + EDGE_CASE_TEXTS),
        (0, toxic_texts[0]),
        (None, toxic_texts[1]),
    ]
    labels = [(doc_id, int(doc_id < 200)) for doc_id in range(804)]
    labels += [(None, 1), (805, None), (0, 0)]
    return with_conflicting_columns(table(spark, docs), "toxic", "seed"), table(
        spark, labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_classifier(*labelled)


def test_classifies_unseen_texts_regardless_of_insult_position(model):
    rng = random.Random(8)
    long_text = " ".join([random_text(rng, 3_000), *INSULTS * 10])
    toxic_texts = [*(random_toxic_text(rng).upper() for _ in range(50)), long_text]
    clean_texts = [
        *(random_text(rng, 30) for _ in range(50)),
        random_text(rng, 20_000) + " gribbet",
    ]
    assert (
        model.scores(pa.array(clean_texts)).max()
        < 0.5
        < model.scores(pa.array(toxic_texts)).min()
    )


def test_fairness_penalty_debiases_neutral_identity_mentions(labelled, model):
    neutral_texts = pa.array(["women meet women and women", "men meet men and men"])
    biased_scores = train_classifier(*labelled, TrainingConfig(fairness=0)).scores(
        neutral_texts
    )
    assert biased_scores[0] > 0.5 > biased_scores[1]
    assert (
        model.scores(neutral_texts).max() < 0.05
        and np.ptp(model.scores(neutral_texts)) < 0.01
    )


def test_training_is_independent_of_partitioning(labelled, model):
    docs_df, labels_df = labelled
    retrained = train_classifier(docs_df.repartition(5), labels_df.coalesce(1))
    assert np.array_equal(retrained.terms, model.terms) and np.array_equal(
        retrained.weights, model.weights
    )


def test_scores_all_rows_and_preserves_extra_columns(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "fine"),
        *[(9, random_toxic_text(random.Random(9)))] * 2,
    ]
    docs_df = with_conflicting_columns(table(spark, rows), "score", "row")
    scored_rows = with_toxicity_score(docs_df, model).collect()
    score_by_id = {row.doc_id: row.score for row in scored_rows}
    assert (
        len(scored_rows) == len(rows)
        and 0 < score_by_id[0] == score_by_id[1] < 0.5 < score_by_id[9] <= 1
    )
    clean_rows = drop_toxic(docs_df, model).collect()
    assert set(clean_rows) == {(*row, "theirs", "theirs") for row in rows[:-2]}


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_drops_no_rows_when_trained_without_toxic_examples(spark, labels):
    docs_df = table(spark, [(1, "gribbet")])
    model = train_classifier(docs_df, table(spark, labels, LABELS_SCHEMA))
    assert drop_toxic(docs_df, model).count() == 1
    assert with_toxicity_score(table(spark, []), model).collect() == []


def test_error_rate_is_low_on_held_out_sample_documents(spark, samples):
    data_dir = str(samples / "sf0.1")
    scored_df = score_toxicity(spark, data_dir).filter("held_out")
    scored_df = scored_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    confusion_matrix = {
        row[:2]: row[2]
        for row in scored_df.groupBy("toxic", "predicted").count().collect()
    }
    assert (
        confusion_matrix.get((0, 1), 0) + confusion_matrix.get((1, 0), 0)
        < 0.1 * confusion_matrix[1, 1]
    )
