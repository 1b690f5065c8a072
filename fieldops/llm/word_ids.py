"""Encode texts as token ids, at a per-word cost that does not grow with the corpus."""

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from fieldops.llm.arrays import (
    lengths_to_offsets,
    hashes_to_buckets,
    concat_ranges,
    mix64,
)
from fieldops.llm.pre_tokens import DELIMITERS, split_pre_tokens
from fieldops.llm.workers import iter_slices

SLOT_BITS = 22
REMEMBERED_IDS = 1 << 25

_SPACES = " \t\n\r"
_BYTES_PER_ENCODING = 1 << 14

# A word's cache key is its own bytes, padded with 0xFF, which never occurs in UTF-8.
_KEY_BYTES = 24
_KEY_PADDING_MASKS = np.triu(
    np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)
).view(np.uint64)
_KEY_HASH_MULTIPLIERS = mix64(np.arange(_KEY_BYTES // 8)) | np.uint64(1)

# These steps drop whitespace, keep consecutive letters together and map each letter independently.
# This holds for Latin, Greek and Cyrillic letters, which never compose with one another.
_END_OF_ALPHABETS = 0x530
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PER_CHAR_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


class WordEncoder:
    """Encodes texts word by word, caching each word's token ids in a fixed-size hash table.

    Each slot stores the last word hashed to it and the span of that word's ids in a shared pool.
    Both are reset when the pool fills up. Words too long for a key rarely recur and are not cached.
    """

    def __init__(self, tokenizer_json: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_buffer(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        suffix = _get_end_of_word_suffix(json.loads(tokenizer_json))
        self._plain = (
            _AlphabeticWordEncoder(tokenizer, vocabulary, suffix) if suffix else None
        )
        self._slots = np.zeros(
            (1 << SLOT_BITS, len(_KEY_HASH_MULTIPLIERS) + 1), np.uint64
        )
        self._pool = np.empty(
            REMEMBERED_IDS, np.min_scalar_type(max(vocabulary.values()))
        )
        self._filled = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets delimiting each text."""
        words, text_offsets = split_pre_tokens(
            texts, _SPACES, DELIMITERS, wide_letters=True
        )
        keys, is_cacheable = _build_word_keys(words)
        if self._plain:
            self._plain.fold_beginnings(keys)
        slots = hashes_to_buckets(keys @ _KEY_HASH_MULTIPLIERS, SLOT_BITS)
        entries = self._slots.take(slots, axis=0)
        is_hit = is_cacheable.copy()
        for part in range(keys.shape[1]):
            is_hit &= entries[:, part] == keys[:, part]
        spans = entries.view(np.int32)[:, -2:]

        if (misses := np.flatnonzero(~is_hit)).size:
            dict_encoded = words.take(misses).dictionary_encode()
            entries[misses, :-1] = keys[misses]
            spans[misses] = self._learn(dict_encoded.dictionary)[
                dict_encoded.indices.to_numpy()
            ]
            misses = misses[is_cacheable[misses]]
            unique_slots, first_indices = np.unique(slots[misses], return_index=True)
            self._slots[unique_slots] = entries[misses[first_indices]]

        starts = spans[:, 0].astype(np.int64)
        stops = spans[:, 1].astype(np.int64)
        ids = self._pool.take(concat_ranges(starts, stops))
        if self._filled > REMEMBERED_IDS * 7 // 8:
            self._slots.fill(0)
            self._filled = 0
        return ids, lengths_to_offsets(stops - starts)[text_offsets]

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode the words, append their ids to the pool, and return each word's span in it."""
        spans = np.empty((len(words), 2), np.int32)
        is_alphabetic = (
            self._plain.among(words) if self._plain else np.zeros(len(words), bool)
        )
        for mask, encode in (is_alphabetic, self._plain), (
            ~is_alphabetic,
            self._encode_singly,
        ):
            indices = np.flatnonzero(mask)
            selected_words = words.take(indices)
            for batch_slice in iter_slices(selected_words, _BYTES_PER_ENCODING):
                ids, offsets = encode(selected_words[batch_slice])
                offsets = offsets + self._filled
                if offsets[-1] > len(self._pool):
                    self._pool = np.resize(self._pool, offsets[-1] * 3 // 2)
                self._pool[offsets[0] : offsets[-1]], self._filled = ids, offsets[-1]
                spans[indices[batch_slice]] = np.column_stack(
                    [offsets[:-1], offsets[1:]]
                )
        return spans

    def _encode_singly(self, words: pa.Array) -> tuple[list[int], np.ndarray]:
        words = words.to_numpy(zero_copy_only=False).tolist()
        encodings = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        ids = [token_id for encoding in encodings for token_id in encoding.ids]
        return ids, lengths_to_offsets(list(map(len, encodings)))


class _AlphabeticWordEncoder:
    """Fast path that passes batches of purely alphabetic words directly to the tokenizer's model.

    Normalization and pre-tokenization dominate the cost of encoding a single word, so their output
    is precomputed once per letter. End-of-word tokens mark the word boundaries in the result.
    """

    def __init__(self, tokenizer: Tokenizer, vocabulary: dict[str, int], suffix: str):
        self._spellings = {ord(" "): " "}
        letters = ""
        for letter in filter(str.isalpha, map(chr, range(_END_OF_ALPHABETS))):
            normalized = tokenizer.normalizer.normalize_str(f"a{letter}a")
            (pre_token, _), *rest = tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            if not rest and pre_token[-2] + suffix in vocabulary:
                self._spellings[ord(letter)] = pre_token[1:-1]
                letters += letter
        self._pattern = rf"\A[{_SPACES}]*[{letters}]+\z"
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [n for token, n in vocabulary.items() if token.endswith(suffix)]
        ] = True
        self._model = Tokenizer(tokenizer.model)
        self._model.pre_tokenizer = CharDelimiterSplit(" ")
        self._beginnings = np.arange(1 << 16, dtype=np.uint16)
        pairs = self._beginnings.view(np.uint8).reshape(-1, 2)
        has_space = np.isin(pairs[:, 0], list(_SPACES.encode()))
        pairs[has_space, 0], pairs[has_space, 1] = ord(" "), list(
            pairs[has_space, 1].tobytes().lower()
        )

    def fold_beginnings(self, keys: np.ndarray) -> None:
        """Normalize keys in place: map leading whitespace to a space and lowercase the next byte."""
        prefixes = keys.view(np.uint16)[:, 0]
        prefixes[:] = self._beginnings.take(prefixes)

    def among(self, words: pa.Array) -> np.ndarray:
        return pc.match_substring_regex(words, self._pattern).to_numpy(
            zero_copy_only=False
        )

    def __call__(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_ltrim(words, _SPACES).to_numpy(zero_copy_only=False)
        normalized = " ".join(words).translate(self._spellings)
        (encoding,) = self._model.encode_batch_fast(
            [normalized], add_special_tokens=False
        )
        ids = np.array(encoding.ids)
        return ids, np.concatenate([[0], np.flatnonzero(self._ends_word[ids]) + 1])


def _get_end_of_word_suffix(config: dict) -> str | None:
    """Return the end-of-word suffix if ``_AlphabeticWordEncoder`` supports the tokenizer, else None."""
    steps = [
        step
        for stage in ("normalizer", "pre_tokenizer")
        for step in (config.get(stage) or {}).get(f"{stage.replace('_', '')}s", [])
    ]
    suffix = config["model"].get("end_of_word_suffix")
    added_tokens = (token["content"] for token in config.get("added_tokens", []))
    is_per_char = steps == _PER_CHAR_NORMALIZERS and all(
        "<" in token for token in added_tokens
    )
    return suffix if is_per_char and suffix == "</w>" else None


def _build_word_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's cache key as a uint64 row, and a mask of the words that fit in a key."""
    _, offsets, content = words.buffers()
    offsets = np.frombuffer(offsets, np.int32).astype(np.int64)
    padded = content.to_pybytes() + bytes(_KEY_BYTES)
    sliding_windows = np.ndarray(
        len(content) + 1, f"V{_KEY_BYTES}", padded, strides=(1,)
    )
    keys = (
        sliding_windows[offsets[:-1]]
        .view(np.uint64)
        .reshape(-1, len(_KEY_HASH_MULTIPLIERS))
    )
    lengths = np.diff(offsets)
    keys |= _KEY_PADDING_MASKS.take(lengths, axis=0, mode="clip")
    return keys, lengths < _KEY_BYTES
