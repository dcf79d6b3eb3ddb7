"""Exact Jaccard similarity self-join of documents over their word shingles.

Documents with identical shingle sets are deduplicated to the one with the lowest ID. These
representatives form candidate pairs if they share a prefix signature (see
:mod:`doorstep.llm.prefixes`) and pass the size and positional (``reach``) filters. Candidates that
also pass the bitmap filter are verified against the full texts.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from doorstep.arrays import mix64
from doorstep.batches import limit_arrow_batch_size, map_batches
from doorstep.llm.prefixes import (
    ShingleSets,
    SimilarityConfig,
    summarize_shingle_sets,
    least_difference,
)
from doorstep.llm.tables import Stage, materialize, workspace
from doorstep.llm.words import split_batches
from doorstep.operators.graphs import connected_components
from doorstep.operators.joins import (
    attach,
    join_summary,
    broadcast_if_small,
    prevent_broadcast,
)

_SET_KEY = ["size", "digest_a", "digest_b"]
# Another pivot pass is not worth its cost once postings join to at most this many groups on average.
_FEW_GROUPS = 64
_POSTINGS_PER_SLICE = 256


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    pivot_passes: int = 4,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the lowest ID in the component) and
    ``set_id`` (the lowest ID with an identical shingle set). The components are exact, but large
    clusters of near-duplicates avoid an all-pairs comparison. For up to ``pivot_passes`` passes,
    documents sharing a signature are compared only with its pivot, the most typical of them. All
    candidate pairs that are still in different components are then verified.

    Each input row produces one output row. A null or blank text has no shingles and forms a
    singleton component. A row with a null ID matches nothing and gets null IDs. Rows with the same
    ID share their matches. Other columns are ignored, and empty input produces empty output.
    """
    with workspace(docs.sparkSession) as stage:
        index = _PrefixIndex(docs, similarity, stage)
        components = _link_by_pivots(index, pivot_passes, stage)
        min_ids = components.groupBy("component").agg(F.min("node").alias("lowest"))
        node_labels = join_summary(components, min_ids, ["component"]).select(
            "node", "lowest"
        )
        component_id = coalesce("lowest", "set_id").alias("component_id")
        members = index.members.join(
            broadcast_if_small(node_labels), expr("set_id = node"), "left"
        )
        return materialize(
            members.select("doc_id", "n_shingles", component_id, "set_id")
        )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    The pairs have ``set_a`` < ``set_b``, the intersection size ``shared`` and the ``union`` size.
    The mapping has ``doc_id``, ``n_shingles`` and ``set_id``. Edge cases are handled as in
    :func:`group_near_duplicates`, which is much cheaper on large, dense clusters of near-duplicates.
    """
    with workspace(docs.sparkSession) as stage:
        index = _PrefixIndex(docs, similarity, stage)
        edges = index.verify(index.remaining_pairs(index.unsettled(index.postings)))
        endpoints = least("a", "b").alias("set_a"), greatest("a", "b").alias("set_b")
        return materialize(edges.select(*endpoints, "shared", "union")), materialize(
            index.members
        )


def count_links(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``n_links``, the number of other matching rows, to the :func:`find_similar_pairs` mapping.

    Exact duplicates are counted from their group size and never expanded into pairs. A row with a
    null ID or no words has zero matches.
    """
    group_sizes = (
        members.dropna(subset="set_id").groupBy("set_id").agg(count("*").alias("rows"))
    )
    symmetric_edges = edges.select("set_a", "set_b").union(
        edges.select("set_b", "set_a")
    )
    neighbor_sizes = attach(
        symmetric_edges.toDF("own", "set_id"),
        prevent_broadcast(group_sizes),
        ["set_id"],
    ).select("own", "rows")
    totals = (
        group_sizes.union(neighbor_sizes)
        .groupBy("set_id")
        .agg((F.sum("rows") - 1).alias("n_links"))
    )
    return attach(members, prevent_broadcast(totals), ["set_id"]).fillna(0, "n_links")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to the row with the lowest ID in each component, keeping all rows with a null ID."""
    is_duplicate = F.max(col("doc_id") != col("component_id")).alias("beaten")
    ids = group_near_duplicates(docs, similarity).dropna().groupBy("doc_id")
    ids = materialize(
        ids.agg(is_duplicate, count("*").alias("rows")).filter("beaten OR rows > 1")
    )
    deduplicated = docs.join(
        broadcast_if_small(ids.select("doc_id")), "doc_id", "left_anti"
    )
    if not (repeated := ids.filter("NOT beaten").select("doc_id")).isEmpty():
        repeated = docs.join(broadcast_if_small(repeated), "doc_id", "left_semi")
        deduplicated = deduplicated.union(repeated.dropDuplicates(["doc_id"]))
    return deduplicated.to(docs.schema)


class _PrefixIndex:
    """Inverted index over prefix signatures.

    ``members`` maps documents to shingle sets. ``postings`` covers signatures shared by multiple sets.
    """

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig, stage: Stage):
        limit_arrow_batch_size(docs.sparkSession)
        self._similarity, self._stage = similarity, stage
        self._texts = docs.select(col("doc_id").cast("bigint"), "text")
        self._sets = sets = stage(summarize_shingle_sets(self._texts, similarity))

        min_ids = (
            sets.filter("size > 0")
            .groupBy(*_SET_KEY)
            .agg(F.min("doc_id").alias("first"))
        )
        set_id = when(col("doc_id").isNotNull(), coalesce("first", "doc_id")).alias(
            "set_id"
        )
        members = attach(
            sets.select("doc_id", *_SET_KEY), prevent_broadcast(min_ids), _SET_KEY
        )
        size = col("size").cast("bigint").alias("n_shingles")
        self.members = stage(members.select("doc_id", size, set_id))

        representatives = broadcast_if_small(
            self.members.filter("doc_id = set_id").select("doc_id")
        )
        postings = sets.join(representatives, "doc_id", "left_semi").select(
            "doc_id", "size", "rarity", inline("prefix")
        )
        # Near-duplicates share most signatures, so merge signatures with identical posting lists.
        # A hash collision only adds candidates.
        posting_list_hash = xxhash64(count("*"), F.min("doc_id"), bit_xor("doc_id"))
        signature_stats = postings.groupBy("signature").agg(
            count("*").alias("n"), posting_list_hash.alias("merged")
        )
        merged = (
            postings.join(
                prevent_broadcast(stage(signature_stats.filter("n > 1"))), "signature"
            )
            .groupBy(col("merged").alias("signature"), "doc_id", "size", "rarity")
            .agg(F.max("reach").alias("reach"))
        )
        self.postings = stage(merged).withColumn("component", col("doc_id"))

    def unsettled(self, postings: DataFrame) -> DataFrame:
        """Keep postings whose signature can still merge components, and add signature statistics.

        ``groups`` is the approximate number of components a posting would join to, ``slices`` is
        the number of salt buckets for the signature, and ``pivot`` is the document with the lowest
        percentage of rare shingles, which is the most likely to match.
        """
        target_component = when(self._is_target(), col("component"))
        signatures = postings.groupBy("signature").agg(
            (
                (F.min("component") < F.max("component"))
                & (count(target_component) > 0)
            ).alias("unsettled"),
            F.min(struct("rarity", "doc_id", "size", "reach", "component")).alias(
                "pivot"
            ),
            approx_count_distinct(target_component, rsd=0.3).alias("groups"),
            ceil(count("*") / _POSTINGS_PER_SLICE).alias("slices"),
        )
        signatures = prevent_broadcast(signatures.filter("unsettled"))
        return self._stage(attach(postings, signatures, ["signature"], "inner"))

    def pivot_pairs(self, postings: DataFrame) -> DataFrame:
        """Pair each signature's pivot with the signature's documents in other components."""
        cross_component = postings.filter(col("component") != col("pivot.component"))
        return cross_component.filter(self._can_link(col("pivot"))).select(
            "pivot.doc_id", "doc_id"
        )

    def remaining_pairs(self, postings: DataFrame) -> DataFrame:
        """Return candidate pairs that share a signature but are in different components.

        Each posting is joined first to the other components with its signature and then to their
        members, so pairs within a component are never generated.
        """
        probe = struct("size", "doc_id", "reach")
        targets = postings.filter(self._is_target()).select(
            "signature",
            "slices",
            col("component").alias("other"),
            probe.alias("target"),
        )
        target_components = targets.drop("target").distinct()
        target_components = target_components.withColumn(
            "slice", explode(sequence(lit(0), col("slices") - 1))
        )
        probes = postings.withColumn("slice", pmod(xxhash64("doc_id"), "slices"))
        probes = probes.join(
            prevent_broadcast(target_components), ["signature", "slice"]
        ).filter("component != other")
        pairs = probes.join(prevent_broadcast(targets), ["signature", "other"])
        pairs = pairs.filter((col("target") < probe) & self._can_link(col("target")))
        return pairs.select("target.doc_id", "doc_id")

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return the ID pairs that meet the threshold, as ``a``, ``b``, ``shared`` and ``union``.

        The parity bitmap filter prunes most dissimilar pairs, so texts are joined only to the rest.
        """
        pairs = _join_pair_attributes(
            pairs.toDF("a", "b").distinct(), self._sets, "size", "parities"
        )
        total_size = col("size_a").cast("bigint") + col("size_b")
        min_difference = least_difference("parities_a", "parities_b")
        passes_filter = 100 * (
            total_size - min_difference
        ) >= self._similarity.percent * (total_size + min_difference)
        pairs = self._stage(pairs.filter(passes_filter).select("a", "b"))

        candidate_ids = broadcast_if_small(
            pairs.select(explode(array("a", "b")).alias("doc_id"))
        )
        pairs = _join_pair_attributes(
            pairs, self._texts.join(candidate_ids, "doc_id", "left_semi"), "text"
        )
        compare = partial(_compare_candidate_pairs, self._similarity)
        return map_batches(
            pairs, compare, "a bigint, b bigint, shared bigint, union bigint"
        )

    def _is_target(self) -> Column:
        """Check whether a posting's ``reach`` allows its set to be the smaller of a similar pair."""
        return self._can_link(struct("size", "reach"))

    def _can_link(self, other: Column) -> Column:
        """Check whether two sets can meet the threshold if this is their first common signature."""
        percent = self._similarity.percent
        max_overlap = least("reach", other["reach"]).cast("bigint")
        return 100 * max_overlap >= percent * (
            col("size") - max_overlap + other["size"]
        )


def _link_by_pivots(index: _PrefixIndex, pivot_passes: int, stage: Stage) -> DataFrame:
    """Return ``node`` and ``component`` for every representative with at least one match."""
    postings = index.postings
    edges = components = postings.selectExpr("doc_id AS node", "component").limit(0)
    for pass_index in range(pivot_passes + 1):
        postings = index.unsettled(postings)
        if (avg_groups := postings.agg(avg("groups")).first()[0]) is None:
            break
        is_last_pass = pass_index == pivot_passes or (
            pass_index > 0 and avg_groups <= _FEW_GROUPS
        )
        pairs = (
            index.remaining_pairs(postings)
            if is_last_pass
            else index.pivot_pairs(postings)
        )
        edges = edges.union(stage(index.verify(pairs)).select("a", "b"))
        components = connected_components(edges)
        if is_last_pass:
            break
        postings = (
            postings.filter(col("doc_id") != col("pivot.doc_id"))
            .join(
                broadcast_if_small(components.toDF("doc_id", "merged")),
                "doc_id",
                "left",
            )
            .withColumn("component", coalesce("merged", "doc_id"))
            .select(*index.postings.columns)
        )
    return components


def _join_pair_attributes(
    pairs: DataFrame, attributes: DataFrame, *columns: str
) -> DataFrame:
    """Join the given attribute columns for documents ``a`` and ``b`` onto each pair.

    Key ``a`` can be heavily skewed. It is joined last, once the rows have their full size, so that
    Spark splits the skewed partitions.
    """
    attributes = attributes.select("doc_id", *columns).distinct()
    for side in ("b", "a"):
        pairs = pairs.join(
            prevent_broadcast(
                attributes.toDF(side, *(f"{name}_{side}" for name in columns))
            ),
            side,
        )
    return pairs


def _compare_candidate_pairs(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text_a", 1 << 19):
        a, b = (
            ShingleSets(batch[name], similarity.shingle_words)
            for name in ("text_a", "text_b")
        )
        salted_hashes = (
            sets.hashes + mix64(sets.owners.view(np.uint64)) for sets in (a, b)
        )
        is_shared = pc.is_in(*map(pa.array, salted_hashes)).to_numpy(
            zero_copy_only=False
        )
        shared = np.bincount(a.owners[is_shared], minlength=len(batch))
        union = a.sizes + b.sizes - shared
        pairs = pa.record_batch(
            dict(a=batch["a"], b=batch["b"], shared=shared, union=union)
        )
        yield pairs.filter(100 * shared >= similarity.percent * union)
