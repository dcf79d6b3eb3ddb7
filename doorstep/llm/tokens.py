"""Compute exact token counts and token ids without sending every word through the tokenizer.

Texts are split into chunks at word boundaries that no pre-token crosses. Each distinct chunk in a
batch is processed once, and frequent chunks are cached across batches.
"""

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from doorstep.arrays import (
    to_binary_array,
    counts_to_offsets,
    expand_counts,
    flatten_bytes,
)
from doorstep.batches import limit_arrow_batch_size, map_batches
from doorstep.llm.words import split_at_offsets, split_batches

_BATCH_BYTES = 4 << 20
_MAX_CACHE_BYTES = 48 << 20
_CHUNKS_PER_CALL = 256
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
# Covers every kind of chunk boundary.
_PROBE_TEXT = "It's 12  o'clock.\n\nWell,\tyes!\r\n  Ünï 3 4 \u0301x ?\n"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary entries that encode to exactly one token on their own.

    Being in the vocabulary is not enough, as an earlier BPE merge can make an entry unreachable.
    Each entry is therefore verified by running the merges on it.
    """
    tokenize = tokenizer.model.tokenize
    return frozenset(
        entry for entry in tokenizer.get_vocab(False) if len(tokenize(entry)) == 1
    )


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each untruncated ``text``.

    Counts match the ``tokenizers`` library without added BOS and EOS tokens; a special token within
    a text counts as one. Pre-tokens verified to be a single token are counted directly, and only
    the rest go through BPE merges.

    Returns one row per input row, including duplicates and rows with a null id. Null text is
    treated as empty. Other columns are ignored, and empty input returns an empty DataFrame. No
    shuffle is required.
    """
    definition = _load_tokenizer_definition(tokenizer_path)
    single_tokens = find_single_token_strings(Tokenizer.from_str(definition))
    counter = docs.sparkSession.sparkContext.broadcast(
        _TokenCounter(definition, single_tokens)
    )

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, size=_BATCH_BYTES):
            chunks, chunk_offsets = _chunks(batch["text"])
            counts = counter.value.memory.look_up(chunks).to_numpy()
            n_bytes = np.diff(flatten_bytes(batch["text"])[1])
            n_tokens = np.diff(counts_to_offsets(counts)[chunk_offsets])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    return map_batches(
        _texts(docs),
        count_batch_tokens,
        "doc_id bigint, n_bytes bigint, n_tokens bigint",
    )


def cut_into_pieces(
    docs: DataFrame, tokenizer_path: str, piece_tokens: int = 2_048, end_id: int = 0
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into pieces of at most ``piece_tokens``.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` offset in the document's token
    ids, its ``length``, and the ``ids`` as little-endian uint32. A null or empty text produces one
    piece containing only ``end_id``. Every row is processed, including duplicates and rows with a
    null id. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(
        _ChunkEncoder(_load_tokenizer_definition(tokenizer_path))
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, size=_BATCH_BYTES):
            chunks, chunk_offsets = _chunks(batch["text"])
            data, byte_offsets = flatten_bytes(encoder.value.memory.look_up(chunks))
            token_offsets = byte_offsets[chunk_offsets] // 4
            ids = np.insert(data.view("<u4"), token_offsets[1:], end_id)
            doc_lengths = np.diff(token_offsets) + 1
            rows, piece_idx = expand_counts(-(-doc_lengths // piece_tokens))
            lengths = np.minimum(
                doc_lengths[rows] - piece_idx * piece_tokens, piece_tokens
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * piece_tokens,
                    "length": lengths,
                    "ids": _serialize_token_ids(ids, lengths),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(_texts(docs), tokenize_and_split, schema)


class _ChunkCache:
    """A size-bounded cache of per-chunk results that calls a function only on cache misses."""

    def __init__(self, function: Callable[[list[str]], pa.Array]):
        self._function = function
        self._chunks = pa.array([], pa.large_string())
        self._results = function([])

    def look_up(self, chunks: pa.Array) -> pa.Array:
        # Frequent chunks tend to be cached early, so evict the newer half.
        while self._chunks.nbytes + self._results.nbytes > _MAX_CACHE_BYTES:
            half = len(self._chunks) // 2
            self._chunks, self._results = self._chunks[:half], self._results[:half]
        encoded = chunks.dictionary_encode()
        dictionary_idx = pc.index_in(self._chunks, encoded.dictionary)
        cache_idx = np.full(len(encoded.dictionary), -1)
        cache_idx[dictionary_idx.drop_null()] = np.flatnonzero(
            dictionary_idx.is_valid()
        )
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(dictionary_idx) + np.arange(len(misses))
        uncached_chunks = encoded.dictionary.take(misses)
        self._results = pa.concat_arrays(
            [self._results, self._function(uncached_chunks.to_pylist())]
        )
        self._chunks = pa.concat_arrays([self._chunks, uncached_chunks])
        return self._results.take(cache_idx).take(encoded.indices)


@dataclass
class _ChunkEncoder:
    """Encodes chunks as token ids. Each worker lazily builds its own tokenizer and cache."""

    definition: str

    @cached_property
    def memory(self) -> _ChunkCache:
        encode = Tokenizer.from_str(self.definition).encode

        def encode_chunks(chunks: list[str]) -> pa.Array:
            ids, counts = [], [np.empty(0, int)]
            for batch in batched(chunks, _CHUNKS_PER_CALL):
                encoding = encode(batch, is_pretokenized=True, add_special_tokens=False)
                ids += encoding.ids
                counts.append(
                    np.bincount(np.array(encoding.word_ids, int), minlength=len(batch))
                )
            return _serialize_token_ids(np.array(ids), np.concatenate(counts))

        return _ChunkCache(encode_chunks)


@dataclass
class _TokenCounter:
    """Counts tokens per chunk, skipping BPE merges for pre-tokens known to be a single token."""

    definition: str
    whole: frozenset[str]

    @cached_property
    def memory(self) -> _ChunkCache:
        tokenizer = Tokenizer.from_str(self.definition)
        single_tokens = self.whole
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        tokenize = tokenizer.model.tokenize

        def count_chunk_tokens(chunk: str) -> int:
            normalized = normalize(chunk)
            if any(token in chunk or token in normalized for token in special_tokens):
                return len(tokenizer.encode(chunk, add_special_tokens=False))
            return sum(
                1 if part in single_tokens else len(tokenize(part))
                for part, _ in pre_tokenize(normalized)
            )

        return _ChunkCache(
            lambda chunks: pa.array(map(count_chunk_tokens, chunks), pa.int64())
        )


def _texts(docs: DataFrame) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(col("doc_id").cast("bigint"), "text")


def _serialize_token_ids(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Serialize consecutive runs of ``counts`` ids, each as a binary value of little-endian uint32."""
    return to_binary_array(ids.astype("<u4", copy=False), counts_to_offsets(counts))


def _chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks, and return the chunks with each text's offsets into them.

    A chunk starts where ASCII whitespace follows a character known not to be whitespace, and where
    a comma or period follows an ASCII letter.
    """
    data, offsets = flatten_bytes(texts)
    is_space = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
    boundaries = np.flatnonzero(is_space[1:] & (data[:-1] > 0x20)) + 1
    after_multibyte = boundaries[data[boundaries - 1] > 0x7F]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[boundaries] = True
    is_boundary[
        after_multibyte[np.isin(data[after_multibyte - 2], _UNICODE_SPACE_BYTES)]
    ] = False
    punctuation_idx = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    is_boundary[
        punctuation_idx[(data[punctuation_idx - 1] | 0x20) - np.uint8(ord("a")) < 26]
    ] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return split_at_offsets(data, boundaries), np.searchsorted(boundaries, offsets)


def _load_tokenizer_definition(path: str) -> str:
    """Load a ``tokenizers`` file as JSON with truncation and padding disabled.

    Raises ``ValueError`` if there is no pre-tokenizer, or if chunking changes a probe text's tokens.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    definition = json.dumps(config | {"truncation": None, "padding": None})
    tokenizer = Tokenizer.from_str(definition)
    probe = " ".join(
        [_PROBE_TEXT, *(token["content"] for token in config["added_tokens"])]
    )
    texts = [probe, *_chunks(pa.array([probe]))[0].to_pylist()]
    expected_ids, *ids_per_chunk = (
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    )
    if tokenizer.pre_tokenizer is None or expected_ids != sum(ids_per_chunk, []):
        raise ValueError(
            f"The tokens of {path} do not end at white space and punctuation."
        )
    return definition
