"""Jobs that run the operators on a directory of corpus tables with production settings."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    trim,
    zeroifnull,
)

from doorstep.llm import (
    chat,
    decontamination,
    fingerprints,
    jaccard,
    packing,
    sharding,
    substrings,
    tokens,
    toxicity,
    warc,
)
from doorstep.llm.tables import read_table, materialize
from doorstep.llm.words import SPACE_PATTERN
from doorstep.session import resolve_output_folder, spread

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"


def fingerprint_documents(
    spark: SparkSession, data_dir: str, *, radius: int = 3
) -> DataFrame:
    """Compute each document's SimHash and count its exact and near fingerprint matches."""
    simhashes = materialize(
        fingerprints.simhash(read_table(spark, data_dir, "documents"))
    )
    return fingerprints.with_neighbour_counts(simhashes, radius, blocks=radius + 3)


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as training text, with a loss mask on the assistant's turns."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    capacity: int = 2_048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return the packing plan: the sequence, offset and checksum of each document chunk."""
    return plan_sequences(_read_documents(spark, data_dir), capacity, tokenizer_dir)


def plan_sequences(
    docs: DataFrame, capacity: int = 2_048, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize, chunk and pack documents, replacing each chunk's token IDs with their CRC-32."""
    tokenizer_path = tokens.resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks = tokens.cut_into_pieces(docs, tokenizer_path, capacity)
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def fill_sequences(
    docs: DataFrame, capacity: int = 2_048, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize, chunk and pack documents into one row per sequence, with its token IDs."""
    tokenizer_path = tokens.resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks = tokens.cut_into_pieces(docs, tokenizer_path, capacity)
    return packing.assemble_sequences(packing.pack_pieces(chunks, capacity))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List documents that contain a benchmark item, with the item and its position."""
    docs, benchmark_items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark_items).drop("text_hash")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity and flag the 20% holdout set excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train_classifier(
        docs, select_training_labels(read_table(spark, data_dir, "labels"))
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scored = toxicity.with_toxicity_score(docs, model)
    return scored.select("doc_id", _is_holdout().alias("held_out"), "score", predicted)


def select_training_labels(labels: DataFrame) -> DataFrame:
    """Return the training split of the labels. The rest are held out for evaluation."""
    return labels.filter(~_is_holdout())


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the lowest ID in its connected component of exact and near-duplicates."""
    return jaccard.group_near_duplicates(_read_documents(spark, data_dir))


def count_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exact and near-duplicates of each document."""
    return jaccard.count_links(
        *jaccard.find_similar_pairs(_read_documents(spark, data_dir))
    )


def audit_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and report each document's removed word count and remaining text hash."""
    docs = read_table(spark, data_dir, "documents")
    deduplicated = substrings.remove_repeats(docs.select("doc_id", "text"))
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), SPACE_PATTERN, " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def count_document_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context limit."""
    tokenizer_path = tokens.resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    counts = tokens.count_tokens(_read_documents(spark, data_dir), tokenizer_path)
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def archive_pages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write pages to a content-addressed archive, export it as WARC and summarize the payloads."""
    folder = resolve_output_folder(spark, output_dir)
    now = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    archive = warc.Archive(spark, f"{folder}/archive")
    archive.write_pages(read_table(spark, data_dir, "pages"), captured_at=now)
    return warc.summarize_payloads(warc.read_warc(archive.export(f"{folder}/warc")))


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    shards: int = 64,
    output_dir: str | None = None,
) -> DataFrame:
    """Write documents to balanced, stable shards and return each document's shard assignment."""
    sharded = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), range(shards)
    )
    stored = sharding.write_shards(
        sharded, f"{resolve_output_folder(spark, output_dir)}/shards"
    )
    n_bytes = zeroifnull(octet_length("text")).cast("bigint")
    return stored.select("doc_id", "slot", "shard", n_bytes.alias("n_bytes"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
