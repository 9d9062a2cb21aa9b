"""Load a byte-level BPE vocabulary from the JSON format of the `tokenizers` library."""

import json
import unicodedata
from collections.abc import Callable, Mapping
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from viewtide.llm.batches import to_list_array, counts_to_offsets

NO_MERGE = np.iinfo(np.int32).max

# Default split pattern of the byte-level pre-tokenizer, used unless the file defines its own.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# In tokens, printable bytes map to themselves and the rest to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_BYTE_TO_UNICODE = [
    chr(byte if byte in _PRINTABLE_BYTES else 256 + _NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
]


class Vocabulary:
    """The tokens, merges and pre-tokenization rules of a tokenizer.

    Unsupported options that would change the token ids raise `ValueError`. Characters are
    classified and normalized with Python's Unicode tables, so letters and combining marks from
    recent Unicode versions may be handled differently than in a library with older tables.
    """

    def __init__(self, description: Mapping) -> None:
        model = description["model"]
        added_tokens = description.get("added_tokens") or []
        _reject_unsupported_options(
            model, "dropout", "continuing_subword_prefix", "ignore_merges"
        )
        for token in added_tokens:
            _reject_unsupported_options(
                token, "single_word", "lstrip", "rstrip", "normalized"
            )
        self._specials = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._normalizers = list(
            map(
                _build_normalizer,
                _get_stage_steps(description, "normalizer", "normalizers"),
            )
        )
        self._word = _build_pre_tokenizer_pattern(
            _get_stage_steps(description, "pre_tokenizer", "pretokenizers")
        )

        token_to_id = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self.byte_ids = np.int32([token_to_id[char] for char in _BYTE_TO_UNICODE])
        self.last_byte_ids = np.int32(
            [token_to_id[char + suffix] for char in _BYTE_TO_UNICODE]
        )
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.merged_ids = np.int32(
            [token_to_id[left + right] for left, right in merges]
        )
        self._pairs = np.int64(
            [token_to_id[left] << 32 | token_to_id[right] for left, right in merges]
        )
        self._ranks = np.append(np.argsort(self._pairs), NO_MERGE).astype(np.int32)
        self._sorted_pairs = np.append(np.sort(self._pairs), np.iinfo(np.int64).max)

        decoder = description.get("decoder")
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError(f"Unsupported decoder: {decoder}")
        self._decodes_bytes = bool(decoder)
        self._tokens = _build_token_bytes(
            token_to_id | self._specials, self._decodes_bytes
        )

    @classmethod
    def read(cls, path: str | Path) -> "Vocabulary":
        """Read a tokenizer file. It does not need to be accessible from the executors."""
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def split(self, text: str) -> list[str]:
        """Split text into normalized words. Special tokens are marked; see `special_ids`."""
        words = []
        for index, segment in enumerate(self._special.split(text)):
            if index % 2:
                words.append(_mark_special_token(segment))
            else:
                for normalize in self._normalizers:
                    segment = normalize(segment)
                words += self._word.findall(segment)
        return words

    def special_ids(self, words: pa.Array) -> np.ndarray:
        """Return the special token id of each word from `split`, or -1 for regular words."""
        indices = pc.index_in(
            words, pa.array(map(_mark_special_token, self._specials), pa.string())
        )
        return np.int32([*self._specials.values(), -1])[
            indices.fill_null(-1).to_numpy()
        ]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or `NO_MERGE`."""
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._sorted_pairs, pairs)
        return np.where(
            self._sorted_pairs[indices] == pairs, self._ranks[indices], NO_MERGE
        )

    @cached_property
    def rank_of_pair(self) -> dict[tuple[int, int], int]:
        """Merge ranks keyed by token id pair, for single-pair lookups."""
        return {
            divmod(pair, 2**32): rank for rank, pair in enumerate(self._pairs.tolist())
        }

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode token ids to text. Without a decoder, the raw tokens are joined with spaces."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        offsets = counts_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        known_tokens = to_list_array(
            tokens.drop_null(),
            counts_to_offsets(np.asarray(tokens.is_valid()))[offsets],
        )
        joined = pc.binary_join(known_tokens, b"" if self._decodes_bytes else b" ")
        return pa.array(
            (text.decode(errors="replace") for text in joined.to_pylist()), pa.string()
        )


def _mark_special_token(special: str) -> str:
    """Mark a special token with a newline, as no regular word mixes newlines with other text."""
    return f"{special}\n"


def _reject_unsupported_options(settings: Mapping, *options: str) -> None:
    if enabled := [option for option in options if settings.get(option)]:
        raise ValueError(f"Unsupported tokenizer options: {', '.join(enabled)}")


def _get_stage_steps(description: Mapping, stage: str, list_key: str) -> list[Mapping]:
    step = description.get(stage)
    return step.get(list_key, [step]) if step else []


def _build_normalizer(step: Mapping) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            return _lower_each_character
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(regex.sub, pattern, content.replace("\\", r"\\"))
    raise ValueError(f"Unsupported normalizer: {step}")


def _lower_each_character(text: str) -> str:
    """Lowercase text without applying Python's final-sigma rule."""
    return text.replace("Σ", "σ").lower()


def _build_pre_tokenizer_pattern(steps: list[Mapping]) -> regex.Pattern:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return regex.compile(_BYTE_LEVEL_PATTERN)
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            compiled = regex.compile(pattern)
            if not compiled.groups and not compiled.match(""):
                return compiled
    raise ValueError(f"Unsupported pre-tokenizer: {steps}")


def _build_token_bytes(token_to_id: Mapping[str, int], decodes_bytes: bool) -> pa.Array:
    """Return the decoded bytes of each token id, with null for unused ids."""
    unicode_to_byte = {char: byte for byte, char in enumerate(_BYTE_TO_UNICODE)}
    tokens: list[bytes | None] = [None] * (max(token_to_id.values()) + 1)
    for token, token_id in token_to_id.items():
        is_byte_level = decodes_bytes and all(char in unicode_to_byte for char in token)
        tokens[token_id] = (
            bytes(map(unicode_to_byte.get, token)) if is_byte_level else token.encode()
        )
    return pa.array(tokens, pa.binary())
