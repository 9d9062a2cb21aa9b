"""Byte-pair encoding and decoding with contiguous rank arrays.

Each word is an array of subwords with a parallel array holding the merge rank of each boundary. A
merge step finds the minimum rank, removes that boundary and recomputes the two adjacent ranks.
Words with the same number of subwords form the rows of a matrix, so each step is vectorized. Words
are deduplicated within a slice of texts, so each distinct word is encoded once.
"""

import heapq

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from viewtide.llm.batches import (
    to_list_array,
    counts_to_offsets,
    to_utf8_buffer,
    with_computed_columns,
)
from viewtide.llm.vocabulary import NO_MERGE, Vocabulary

# Rank scanning is quadratic in word length, so longer words use an equivalent heap-based merge.
SHORT_WORD_BYTES = 128

_SLICE_BYTES = 2 * 1024 * 1024
_REMOVED_TOKEN = -1
_TOKEN_IDS_SCHEMA = {"token_ids": "array<int>"}
_DECODED_SCHEMA = {"decoded": "string"}


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Encode each full text as `token_ids`, replacing any existing column of that name.

    Null and empty texts produce no tokens. Special tokens in the text map to their ids, but none
    are inserted. Ties between pairs merge leftmost first. All rows are kept, including duplicates.
    """
    broadcast_vocab = _broadcast_vocabulary(docs, vocabulary)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [encode(texts, broadcast_vocab.value)]

    return with_computed_columns(
        docs, [text_col], _TOKEN_IDS_SCHEMA, encode_batch, slice_bytes=_SLICE_BYTES
    )


def decode_tokens(
    docs: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each list of token ids into `decoded`, replacing any existing column of that name.

    Null and empty lists decode to an empty string. Null and unknown ids are skipped.
    """
    broadcast_vocab = _broadcast_vocabulary(docs, vocabulary)
    return with_computed_columns(
        docs,
        [ids_col],
        _DECODED_SCHEMA,
        lambda ids: [broadcast_vocab.value.decode(ids)],
    )


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Apply the equivalent of `encode_texts` then `decode_tokens` in a single Python pass."""
    broadcast_vocab = _broadcast_vocabulary(docs, vocabulary)

    def encode_and_decode_batch(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        ids = encode(texts, broadcast_vocab.value)
        return ids, broadcast_vocab.value.decode(ids)

    return with_computed_columns(
        docs,
        [text_col],
        _TOKEN_IDS_SCHEMA | _DECODED_SCHEMA,
        encode_and_decode_batch,
        slice_bytes=_SLICE_BYTES,
    )


def encode(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token ids of each text in an Arrow array."""
    pretokenized = [vocabulary.split(text or "") for text in texts.to_pylist()]
    word_lists = pa.array(pretokenized, pa.list_(pa.string()))
    words = word_lists.flatten().dictionary_encode()
    tokens = _encode_words(words.dictionary, vocabulary).take(words.indices)
    return to_list_array(
        tokens.values, tokens.offsets.take(word_lists.offsets).to_numpy()
    )


def _broadcast_vocabulary(docs: DataFrame, vocabulary: Vocabulary) -> Broadcast:
    return docs.sparkSession.sparkContext.broadcast(vocabulary)


def _encode_words(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return each word's token ids, merging within the word's byte range in a flat buffer."""
    word_bytes, offsets = to_utf8_buffer(words)
    starts, lengths = offsets[:-1], np.diff(offsets)
    symbols = vocabulary.byte_ids[word_bytes]
    symbols[offsets[1:] - 1] = vocabulary.last_byte_ids[word_bytes[offsets[1:] - 1]]
    tokens = np.full(len(symbols), _REMOVED_TOKEN, np.int32)

    special_ids = vocabulary.special_ids(words)
    is_special = special_ids >= 0
    is_long = lengths > SHORT_WORD_BYTES
    tokens[starts[is_special]] = special_ids[is_special]
    is_short = ~is_special & ~is_long
    _merge_short_words(symbols, starts[is_short], lengths[is_short], vocabulary, tokens)
    for word_index in np.flatnonzero(is_long & ~is_special):
        span = slice(offsets[word_index], offsets[word_index + 1])
        tokens[span] = _merge_long_word(symbols[span], vocabulary)

    is_token = tokens != _REMOVED_TOKEN
    return to_list_array(tokens[is_token], counts_to_offsets(is_token)[offsets])


def _merge_short_words(
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    vocabulary: Vocabulary,
    tokens: np.ndarray,
) -> None:
    """Merge words in batches of decreasing subword count, writing the results to `tokens`.

    After each merge, a word joins the batch with one fewer subword. `ranks[word, i]` is the rank of
    the boundary before `subwords[word, i]`. The first and last boundaries never merge.
    """
    max_width = lengths.max(initial=0)
    offsets = np.empty(0, np.int64)
    subwords, ranks = np.empty((0, max_width), np.int32), np.empty(
        (0, max_width + 1), np.int32
    )
    for width in range(max_width, 0, -1):
        new_offsets = starts[lengths == width]
        new_subwords = symbols[new_offsets[:, None] + np.arange(width)]
        new_ranks = np.full((len(new_offsets), width + 1), NO_MERGE, np.int32)
        new_ranks[:, 1:-1] = vocabulary.ranks(new_subwords[:, :-1], new_subwords[:, 1:])
        offsets = np.concatenate([offsets, new_offsets])
        subwords, ranks = np.vstack([subwords, new_subwords]), np.vstack(
            [ranks, new_ranks]
        )

        boundaries = ranks.argmin(axis=1)
        is_done = boundaries == 0
        tokens[offsets[is_done, None] + np.arange(width)] = subwords[is_done]
        offsets, subwords, ranks, boundaries = (
            array[~is_done] for array in (offsets, subwords, ranks, boundaries)
        )
        subwords, ranks = _merge_at_boundaries(subwords, ranks, boundaries, vocabulary)


def _merge_at_boundaries(
    subwords: np.ndarray,
    ranks: np.ndarray,
    boundaries: np.ndarray,
    vocabulary: Vocabulary,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the subword pair at each word's given boundary and recompute the adjacent ranks."""
    num_words, width = subwords.shape
    word_indices = np.arange(num_words)
    subwords[word_indices, boundaries - 1] = vocabulary.merged_ids[
        ranks[word_indices, boundaries]
    ]
    keep_mask = np.arange(width + 1) != boundaries[:, None]
    subwords = subwords[keep_mask[:, :-1]].reshape(num_words, width - 1)
    ranks = ranks[keep_mask].reshape(num_words, width)
    for adjacent in (boundaries - 1, boundaries):
        is_inner = (adjacent > 0) & (adjacent < width - 1)
        rows = word_indices[is_inner]
        cols = adjacent[is_inner]
        ranks[rows, cols] = vocabulary.ranks(
            subwords[rows, cols - 1], subwords[rows, cols]
        )
    return subwords, ranks


def _merge_long_word(symbols: np.ndarray, vocabulary: Vocabulary) -> list[int]:
    subwords = [_REMOVED_TOKEN, *symbols.tolist(), _REMOVED_TOKEN]
    prev_pos = list(range(-1, len(subwords) - 1))
    next_pos = list(range(1, len(subwords) + 1))

    def get_pair_rank(pos: int) -> int:
        return vocabulary.rank_of_pair.get(
            (subwords[pos], subwords[next_pos[pos]]), NO_MERGE
        )

    heap = sorted((get_pair_rank(pos), pos) for pos in range(len(subwords) - 1))
    while heap[0][0] != NO_MERGE:
        rank, pos = heapq.heappop(heap)
        if rank == get_pair_rank(pos):
            subwords[pos], subwords[next_pos[pos]] = (
                int(vocabulary.merged_ids[rank]),
                _REMOVED_TOKEN,
            )
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (prev_pos[pos], pos):
                heapq.heappush(heap, (get_pair_rank(changed_pos), changed_pos))
    return subwords[1:-1]
