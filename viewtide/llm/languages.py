"""Language identification by cross-parsing.

A text is split greedily into the longest phrases that occur in a language's training text, which a
suffix automaton finds in one step per byte. The number of phrases, times the logarithm of the
training text's length, estimates the cross-entropy (Ziv and Merhav, "A measure of relative entropy
between individual sequences", 1993). The language with the lowest estimate is predicted.
"""

import string
import zlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, length

from viewtide.llm.batches import (
    positions_within_groups,
    to_utf8_buffer,
    with_computed_columns,
)
from viewtide.llm.sampling import gather_passages, sample_per_label
from viewtide.llm.words import SPACE, build_case_fold_table
from viewtide.sources.storage import checkpointed

UNDETERMINED = "und"
MODEL_LIMIT_BYTES = 128 * 1024 * 1024

# Parsing is vectorized across blocks of this many bytes. No phrase spans two blocks.
BLOCK_BYTES = 256

_PASSAGE_CHARS = 200
_PADDING_BYTE = 0
_LETTER_PATTERN = r"\p{L}"
_LETTER_BYTES = build_case_fold_table(string.ascii_lowercase)
# Penalty, in phrases, for a byte that does not occur in a language's training text.
_UNSEEN_BYTE_COST = 2.0


@dataclass(frozen=True)
class SuffixAutomaton:
    """The suffix automaton of a training text, compressed for broadcast to the executors."""

    packed: bytes
    text_bytes: int

    @cached_property
    def moves(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The source state, byte and target state of every transition. The initial state is 0."""
        transitions = np.frombuffer(zlib.decompress(self.packed), np.int32)
        state_deltas, symbols, targets = transitions.reshape(3, -1)
        return (
            state_deltas.cumsum(dtype=np.int32),
            symbols.astype(np.uint8),
            targets.copy(),
        )

    def count_phrases(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Parse each column of `blocks`, and count its matched phrases and its unseen bytes."""
        table, byte_to_column, unseen_column = self._parsing_table()
        entry, phrase_counts, unseen_counts = np.zeros((3, blocks.shape[1]), np.int32)
        for symbols in blocks:
            columns = byte_to_column.take(symbols)
            entry = table.take((entry >> 1) + columns)
            phrase_counts += entry & 1
            unseen_counts += columns == unseen_column
        return phrase_counts - unseen_counts, unseen_counts

    def _parsing_table(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Build a dense transition table where a byte that cannot extend a phrase starts a new one.

        Each entry is twice the offset of the target state's row, plus one if a new phrase starts.
        """
        states, symbols, targets = self.moves
        alphabet = symbols[states == 0]
        unseen_column = len(alphabet)
        width = len(alphabet) + 2
        byte_to_column = np.full(256, unseen_column, np.int32)
        byte_to_column[alphabet] = np.arange(len(alphabet))
        byte_to_column[_PADDING_BYTE] = unseen_column + 1

        entries = 2 * width * targets + (states == 0)
        restart_entries = np.int32([*entries[states == 0], 1, 0])
        table = np.tile(restart_entries, targets.max(initial=0) + 1)
        table[states * width + byte_to_column[symbols]] = entries
        return table, byte_to_column, unseen_column


LanguageModel = dict[str, SuffixAutomaton]


def train_language_model(
    docs: DataFrame,
    *,
    text_col: str = "text",
    label_col: str = "lang",
    sample_docs: int = 1000,
    sample_bytes: int = 256 * 1024,
) -> LanguageModel:
    """Build one automaton per language, sampling `sample_bytes` from `sample_docs` of its texts.

    Rows with a null label or no letters are dropped, and texts are deduplicated. The model's size
    is checked before it is collected; exceeding `MODEL_LIMIT_BYTES` raises `ValueError`.
    """
    labelled = docs.select(
        col(label_col).cast("string").alias("label"),
        col(text_col).cast("string").alias("text"),
    ).where(col("label").isNotNull() & col("text").rlike(_LETTER_PATTERN))
    sample = sample_per_label(labelled, "text", sample_docs)
    passages = gather_passages(sample, _PASSAGE_CHARS, sample_bytes)
    training_texts = passages.select("label", array_join("passages", " ").alias("text"))

    output_schema = {"packed": "binary", "text_bytes": "bigint"}
    automata = checkpointed(
        with_computed_columns(
            training_texts, ["text"], output_schema, _build_automata, keep_inputs=False
        )
    )
    if (automata.select(F.sum(length("packed"))).first()[0] or 0) > MODEL_LIMIT_BYTES:
        raise ValueError("There are too many languages for this sample_bytes; lower it")
    rows = sorted(automata.collect())
    return {
        label: SuffixAutomaton(bytes(packed), text_bytes)
        for label, packed, text_bytes in rows
    }


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Predict the language of each full text, adding `lang_pred` and a `score` from 0 to 1.

    The score is the language's softmax probability, times the fraction of the text's bytes seen in
    its training text. It is low for very short texts and for those in an unknown script.

    A text that is null or has no letters gets `und` and 0, as does every text if the model is
    empty. Ties go to the language that sorts first, with a score of at most 0.5. All rows are
    preserved, including duplicates. Input columns named `lang_pred` or `score` are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    output_schema = {"lang_pred": "string", "score": "double"}
    return with_computed_columns(
        docs,
        [text_col],
        output_schema,
        lambda texts: _identify_batch(texts, broadcast_model.value),
    )


def build_suffix_automaton(text: bytes) -> SuffixAutomaton:
    """Build the minimal automaton that has a path for every substring (Blumer et al., 1985)."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, max_lengths, last = [-1], [0], 0
    for byte in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][byte]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    triples = (
        (state, *transition)
        for state, outgoing in enumerate(transitions)
        for transition in outgoing.items()
    )
    encoded = np.fromiter(triples, (np.int32, 3)).T
    encoded[0] = np.diff(encoded[0], prepend=0)
    return SuffixAutomaton(zlib.compress(encoded.tobytes(), level=1), len(text))


def _build_automata(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    normalized, lengths = _normalize_texts(texts)
    automata = (
        build_suffix_automaton(text.tobytes())
        for text in np.split(normalized, lengths.cumsum()[:-1])
    )
    return pa.array([automaton.packed for automaton in automata], pa.binary()), lengths


def _identify_batch(
    texts: pa.Array, model: LanguageModel
) -> tuple[pa.Array, np.ndarray]:
    if not model:
        return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
    texts = texts.cast(pa.large_string()).fill_null("")
    costs, byte_coverage = _cross_parse(
        texts, [model[language] for language in sorted(model)]
    )
    best_indices = costs.argmin(axis=0)
    probabilities = 1 / np.exp(costs.min(axis=0) - costs).sum(axis=0)
    scores = probabilities * byte_coverage[best_indices, np.arange(len(best_indices))]
    predictions = pa.array(sorted(model)).take(best_indices)
    has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN)
    return pc.if_else(has_letter, predictions, UNDETERMINED), np.where(
        has_letter, scores, 0.0
    )


def _cross_parse(
    texts: pa.Array, automata: list[SuffixAutomaton]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized parsing cost and fraction of known bytes, per language and text.

    A short training text yields only short matches, so its phrases are down-weighted.
    """
    normalized, lengths = _normalize_texts(texts)
    block_counts = -(-lengths // BLOCK_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), block_counts)
    remaining_bytes = lengths[text_indices] - BLOCK_BYTES * positions_within_groups(
        block_counts
    )
    blocks = np.full((len(text_indices), BLOCK_BYTES), _PADDING_BYTE, np.uint8)
    blocks[np.arange(BLOCK_BYTES) < remaining_bytes[:, None]] = normalized
    blocks = np.ascontiguousarray(blocks.T)

    phrase_bits = np.log2([automaton.text_bytes + 2 for automaton in automata])
    costs, byte_coverage = [], []
    for automaton, weight in zip(
        automata, phrase_bits / phrase_bits.max(), strict=True
    ):
        phrase_counts, unseen_counts = automaton.count_phrases(blocks)
        costs.append(
            np.bincount(
                text_indices,
                weight * phrase_counts + _UNSEEN_BYTE_COST * unseen_counts,
                len(texts),
            )
        )
        byte_coverage.append(
            1
            - np.bincount(text_indices, unseen_counts, len(texts))
            / np.maximum(lengths, 1)
        )
    return np.array(costs), np.array(byte_coverage)


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalize texts to lowercase words, each followed by a space. Return bytes and lengths."""
    buffer, offsets = to_utf8_buffer(pc.utf8_lower(texts), ending=b" ")
    case_folded = _LETTER_BYTES[buffer]
    in_word = case_folded != SPACE
    keep_mask = in_word | np.roll(in_word, 1)
    return case_folded[keep_mask], np.add.reduceat(
        keep_mask, offsets[:-1], dtype=np.int64
    )
