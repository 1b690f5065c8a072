import math
import os
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st

from fieldops.llm import pre_tokens
from fieldops.llm.token_counts import (
    DEFAULT_VOCABULARY,
    PrefixTrie,
    UnigramModel,
    count_tokens,
)
from tests.llm.support import (
    assert_clashing_columns_intact,
    documents,
    edge_case_rows,
    measure_peak_bytes,
    generate_prose,
    with_clashing_columns,
)

PIECES = {"a": -2.0, "b": -2.0, "ab": -4.0, "ba": -3.0, "abab": -5.0, "bbé": -7.0}


def enumerate_segmentations(word: str):
    if not word:
        yield 0.0, 0
    for stop in range(1, len(word) + 1):
        if word[:stop] in PIECES or stop == 1:
            head = (PIECES[word[:stop]], 1) if word[:stop] in PIECES else (-17.0, 2)
            yield from (
                (head[0] + s, head[1] + n)
                for s, n in enumerate_segmentations(word[stop:])
            )


def reference_viterbi(model: UnigramModel, text: str) -> tuple[float, int]:
    """Return the Viterbi score and token count of the full text, without pre-tokens or a trie."""
    best = [(0.0, 0)]
    for stop, character in enumerate(text, 1):
        starts = range(max(stop - 16, 0), stop)
        edges = [
            (start, model.scores.get(text[start:stop], -math.inf), 1)
            for start in starts
        ]
        if edges[-1][1] == -math.inf:
            edges.append((stop - 1, model.unknown_score, len(character.encode())))
        best.append(max((best[i][0] + score, best[i][1] - n) for i, score, n in edges))
    return best[-1][0], -best[-1][1]


@pytest.fixture(scope="module")
def processor() -> sentencepiece.SentencePieceProcessor:
    path = Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return sentencepiece.SentencePieceProcessor(model_file=str(path))


@given(st.lists(st.text("abé", max_size=9), max_size=12))
def test_trie_finds_best_segmentation_with_fewest_tokens(words):
    trie = PrefixTrie(UnigramModel(PIECES, byte_fallback=True))
    for word in words:
        assert trie.insert(word) == max(
            enumerate_segmentations(word), key=lambda s: (s[0], -s[1])
        )
    assert trie.scored_prefixes == len(
        {w[:n] for w in words for n in range(1, len(w) + 1)}
    )


def test_trie_counts_very_long_word_within_memory_limit():
    trie = PrefixTrie(UnigramModel(PIECES, byte_fallback=True))
    results = []
    assert (
        measure_peak_bytes(lambda: results.append(trie.insert("abab" * 25_000)))
        < 20 << 20
    )
    assert results == [(25_000 * PIECES["abab"], 25_000)]


def test_counts_match_reference_viterbi(spark, processor):
    model = UnigramModel.of(processor)
    rows = count_tokens(
        with_clashing_columns(documents(spark, edge_case_rows()), "n_tokens")
    ).collect()

    assert len(rows) == len(edge_case_rows())
    assert_clashing_columns_intact(rows)
    for row in rows:
        score, n_tokens = reference_viterbi(
            model, processor.normalize(row.text or "").replace("▁", " ")
        )
        assert (row.n_tokens, row.log_prob) == (n_tokens, pytest.approx(score))
    assert {(row.n_pre_tokens, row.n_tokens) for row in rows if not row.text} == {
        (0, 0)
    }


def test_counts_approximate_sentencepiece_encoder(spark, processor):
    text = generate_prose("close", 5000)
    n_tokens = count_tokens(documents(spark, [(1, text)])).first().n_tokens
    assert n_tokens == pytest.approx(len(processor.encode(text)), rel=0.05)


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, [])).collect() == []


def test_rejects_pieces_that_cross_word_boundaries():
    with pytest.raises(ValueError, match="across the end of a word"):
        UnigramModel({"of the": -1.0}, byte_fallback=False)


@given(st.lists(st.lists(st.text("ab é.\n", max_size=20), max_size=5), max_size=6))
def test_cache_returns_every_pre_token_after_overflow(batches):
    cache = pre_tokens.PreTokenCache(lambda words: words, " ", pre_tokens.DELIMITERS)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(pre_tokens, "MAX_REMEMBERED_BYTES", 40)
        for texts in batches:
            words, offsets = cache.look_up(pa.array(["skipped", *texts])[1:])
            spans = zip(offsets[:-1], offsets[1:], strict=True)
            assert [
                "".join(words[start:stop].to_pylist()) for start, stop in spans
            ] == texts
