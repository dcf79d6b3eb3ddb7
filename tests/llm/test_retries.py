"""Tasks that fail halfway and run again change no result. All texts are made up for the test."""

import random
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from doorstep.llm import jobs
from doorstep.llm.jaccard import group_near_duplicates
from doorstep.llm.sharding import assign_shards, write_shards
from doorstep.llm.substrings import remove_repeats
from doorstep.llm.tables import materialize
from doorstep.llm.warc import Archive, read_warc, write_warc
from doorstep.session import fresh_folder
from tests.llm.corpus import replace_random_words, random_text, table


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it emits partial output."""

    def inject_failure(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, len(batch) // 2)
                raise OSError("A failure made up for the test.")
            yield batch

    return df.mapInArrow(inject_failure, df.schema)


def shard(docs: DataFrame) -> DataFrame:
    return write_shards(
        assign_shards(docs, range(3)), fresh_folder(docs.sparkSession, "shards")
    )


@pytest.fixture(scope="module")
def docs(spark) -> DataFrame:
    rng = random.Random(16)
    texts = [random_text(rng, rng.randint(60, 400)) for _ in range(20)]
    texts += [replace_random_words(rng, text, rng.randint(0, 2)) for text in texts[:10]]
    return materialize(table(spark, list(enumerate(texts))))


@pytest.mark.parametrize(
    "operator", [group_near_duplicates, remove_repeats, jobs.plan_sequences, shard]
)
def test_task_retries_produce_same_rows(docs, operator):
    assert Counter(operator(fail_first_attempt(docs)).collect()) == Counter(
        operator(docs).collect()
    )


def test_task_retry_writes_each_warc_record_exactly_once(spark, docs, tmp_path):
    pages_df = docs.selectExpr(
        "doc_id AS page_id", "'http://example.com/' AS url", "text AS html"
    )
    archive = Archive(spark, str(tmp_path / "archive")).write_pages(
        pages_df, "2025-01-31T12:00:00Z"
    )
    records_df = materialize(archive.records())
    write_warc(fail_first_attempt(records_df), str(tmp_path / "warc"))
    paths_df = table(
        spark, [(path.as_uri(),) for path in tmp_path.glob("warc/*.gz")], "path string"
    )
    actual = read_warc(paths_df).drop("path").collect()
    assert sorted(map(tuple, actual)) == sorted(map(tuple, records_df.collect()))
