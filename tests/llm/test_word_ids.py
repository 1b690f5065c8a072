import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fieldops.llm import word_ids
from fieldops.llm.packing import DEFAULT_TOKENIZER
from fieldops.llm.word_ids import WordEncoder

# Synthetic fragments, concatenated to build deliberately garbled test inputs.
TEXT_FRAGMENTS = [*"abB× ßİΣςéЖ́ \n\t.,'s7\0中😀", "</w>", "x" * 22, "\0" * 24]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|Endoftext|>"]


def read_tokenizer_file(filename: str = DEFAULT_TOKENIZER) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], filename).read_bytes()


def assert_matches_tokenizer(
    encoder: WordEncoder, tokenizer: Tokenizer, texts: list[str]
) -> None:
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    actual = [
        ids[start:stop].tolist()
        for start, stop in zip(offsets[:-1], offsets[1:], strict=True)
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(("slot_bits", "remembered"), [(2, 50), (12, 1 << 16)])
def test_hash_collisions_and_cache_overflow_do_not_change_ids(
    monkeypatch, slot_bits, remembered
):
    monkeypatch.setattr(word_ids, "SLOT_BITS", slot_bits)
    monkeypatch.setattr(word_ids, "REMEMBERED_IDS", remembered)
    encoder = WordEncoder(read_tokenizer_file())
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file())

    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
            max_size=5,
        )
    )
    def check_encoding(texts):
        for _ in range(2):
            assert_matches_tokenizer(encoder, tokenizer, texts)

    check_encoding()


def test_unicode_characters_match_reference_tokenizer():
    texts = [f"{c} {c}{c} a{c}, {c}a\n{c}a." for c in map(chr, range(0x600))]
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file())
    assert_matches_tokenizer(WordEncoder(read_tokenizer_file()), tokenizer, texts)


def test_matches_tokenizer_that_preserves_whitespace_and_case():
    tokenizer_json = read_tokenizer_file("byte_bpe_50k.json")
    texts = ["The café, the Café and the cafe.", ""]
    assert_matches_tokenizer(
        WordEncoder(tokenizer_json), Tokenizer.from_buffer(tokenizer_json), texts
    )


def test_new_words_are_batched_and_cached_words_are_not_reencoded(monkeypatch):
    encoder = WordEncoder(read_tokenizer_file())
    original_encode = Tokenizer.encode_batch_fast
    calls = []

    def encode_spy(tokenizer: Tokenizer, texts: list[str], **kwargs) -> list:
        calls.append(len(texts))
        return original_encode(tokenizer, texts, **kwargs)

    monkeypatch.setattr(Tokenizer, "encode_batch_fast", encode_spy)
    texts = pa.array([" ".join(f"W{a}r{b}" for a in "aeiouñé" for b in "bcdfgж")])
    for _ in range(2):
        encoder.encode(texts)
    assert calls == [1]
