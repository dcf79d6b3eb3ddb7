"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input table directory. Every
stage except the last returns documents and preserves all input columns, regardless of their names.
Row handling depends only on ``doc_id`` and the full, untruncated ``text``, so nulls in other
columns pass through. Empty input produces empty output.
"""

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from doorstep.cli import main
from doorstep.llm.decontamination import drop_contaminated
from doorstep.llm.jaccard import drop_near_duplicates
from doorstep.llm.jobs import fill_sequences, plan_sequences, select_training_labels
from doorstep.llm.stages import Step, run_in_scratch, run_with_checkpoints
from doorstep.llm.substrings import remove_repeats
from doorstep.llm.tables import read_table, table_path
from doorstep.llm.toxicity import drop_toxic, train_classifier


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags.

    A score of exactly 0.5 counts as toxic. Null text is scored as an empty string, rows with a
    null id are scored normally, and duplicate rows are all kept or all dropped. If there are no
    labels, every row is kept.
    """
    labels = select_training_labels(read_table(spark, sf_dir, "labels"))
    return drop_toxic(docs, train_classifier(docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates.

    If several rows share that id, one is kept. Null and blank texts never count as duplicates, and
    rows with a null id are always kept.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages from each text and drop documents that are left empty.

    Every occurrence is removed, so no tie-breaking is needed. Duplicate rows and rows with a null
    id count as occurrences too. Null, empty and short texts are kept. ``n_chars`` is recomputed
    only for rows where text was removed.
    """
    wrapped_df = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    deduplicated_df = remove_repeats(wrapped_df).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("row.n_chars"))
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return deduplicated_df.select(updated_row.alias("row")).select("row.*")


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts are kept, and null or empty items never match. Duplicate rows are all kept
    or all dropped. Rows with a duplicate or null id are evaluated independently on their own text.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk a position in a training sequence.

    Null or empty text yields only the end token, and long text is split into multiple chunks. Every
    row is packed, including duplicates and rows with a null id. Ties between chunks of equal length
    are broken by input order. Other columns are dropped.
    """
    return plan_sequences(docs)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("near_duplicates", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_into_sequences),
]
_STAGE_INPUT_TABLES = {
    "toxicity": ["documents", "labels"],
    "decontamination": ["benchmark"],
}


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materialising each stage's output as Parquet."""
    return run_in_scratch(
        read_table(spark, sf_dir, "documents"), _build_steps(spark, sf_dir)
    )


def publish_sequences(
    spark: SparkSession, data_dir: str, *, output_dir: str, force: bool = False
) -> DataFrame:
    """Clean the documents and publish them as training sequences with token ids.

    Each filter's output is also published as a checkpoint, so an interrupted run resumes where it
    stopped, and a new benchmark reruns only decontamination and packing. Code and tokenizer changes
    do not invalidate checkpoints; set ``force`` to recompute them. Returns the sequences.
    """
    *filter_steps, _ = _build_steps(spark, data_dir)
    steps = [*filter_steps, Step("sequences", fill_sequences)]
    return run_with_checkpoints(
        read_table(spark, data_dir, "documents"), steps, output_dir, force
    )


def _build_steps(spark: SparkSession, folder: str) -> list[Step]:
    steps = []
    for name, stage in STAGES:
        input_paths = [
            table_path(folder, table) for table in _STAGE_INPUT_TABLES.get(name, [])
        ]
        steps.append(Step(name, partial(stage, spark, sf_dir=folder), input_paths))
    return steps


if __name__ == "__main__":
    main(modules=[sys.modules[__name__]])
