"""Tokenizer loading, pre-tokenization and caching to avoid re-tokenizing repeated words."""

import os
from collections.abc import Callable
from functools import cache, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

# The whole pre-token cache is scanned once per slice, so slices should be large.
SLICE_BYTES = 1 << 22
MAX_REMEMBERED_BYTES = 24 << 20
MAX_TOKENIZER_BYTES = 64 << 20

# Common trailing characters that would otherwise give the same word different cache keys.
DELIMITERS = ".,;:!?\n"


def broadcast_tokenizer(spark: SparkSession, file: str) -> Broadcast:
    """Broadcast a tokenizer file's bytes to the executors.

    A bare file name is resolved against the ``TOKENIZER_DIR`` environment variable.
    """
    path = (
        Path(file)
        if os.path.dirname(file)
        else Path(os.environ.get("TOKENIZER_DIR", ""), file)
    )
    if not path.is_file():
        raise FileNotFoundError(
            f"No tokenizer at {path}; give its path or set TOKENIZER_DIR."
        )
    if path.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large to be a tokenizer.")
    return spark.sparkContext.broadcast(path.read_bytes())


def split_pre_tokens(
    texts: pa.Array, spaces: str, delimiters: str, wide_letters: bool = False
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each run of ``spaces`` and before ``delimiters`` that follow a letter a-z.

    Returns the pre-tokens, which concatenate to the original texts, and the index of each text's
    first one. No text is copied. With ``wide_letters``, accented Latin and Cyrillic letters also
    count as letters.
    """
    texts = texts.cast(pa.string())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    content = content.slice(offsets[0], offsets[-1] - offsets[0])
    offsets = offsets - offsets[0]
    data = np.frombuffer(content, np.uint8)

    def matches_any(characters: str) -> np.ndarray:
        matches = (data == code for code in characters.encode("ascii"))
        return reduce(np.logical_or, matches, np.zeros(len(data), bool))

    is_space = matches_any(spaces)
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_delimiter = matches_any(delimiters)
    if wide_letters:
        char_starts = np.flatnonzero(is_delimiter[2:])
        is_letter[char_starts + 1] |= _two_byte_letters()[
            data[char_starts], data[char_starts + 1]
        ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_space[1:] & ~is_space[:-1]) | (
        is_delimiter[1:] & is_letter[:-1]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    pre_tokens = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), content
    )
    return pre_tokens, np.searchsorted(boundaries, offsets)


@cache
def _two_byte_letters() -> np.ndarray:
    """Build a lookup table of the byte pairs that encode a Latin or Cyrillic letter in UTF-8."""
    is_letter = np.zeros((256, 256), bool)
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x400, 0x480)]):
        # A lowercased dotted capital I ends in a combining mark, which merges with the next delimiter.
        is_letter[tuple(letter.encode())] = letter.lower().isalpha()
    return is_letter


class PreTokenCache:
    """A size-bounded cache of ``compute`` results, keyed by pre-token.

    When full, it evicts the newer half, since frequent words tend to be seen first.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], spaces: str, delimiters: str
    ):
        self._compute = compute
        self._spaces = spaces
        self._stops = delimiters
        self._known = pa.array([], pa.string())
        self._results = compute(self._known)

    def look_up(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the result for every pre-token and the index of each text's first pre-token."""
        pa.default_memory_pool().release_unused()
        pre_tokens, bounds = split_pre_tokens(texts, self._spaces, self._stops)
        encoded = pre_tokens.dictionary_encode()
        hits = pc.index_in(self._known, value_set=encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[hits.drop_null()] = np.flatnonzero(hits.is_valid())

        misses = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        keys = pa.concat_arrays([self._known, misses])
        results = pa.concat_arrays([self._results, self._compute(misses)])
        while keys.nbytes > MAX_REMEMBERED_BYTES:
            keys = keys[: len(keys) // 2]
        self._known, self._results = keys, results[: len(keys)]
        return results.take(cache_indices).take(encoded.indices), bounds
