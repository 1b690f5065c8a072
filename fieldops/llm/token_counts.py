"""Count tokens under a unigram tokenizer, using Viterbi segmentation memoized in a prefix trie.

A word's best segmentation follows from the forward scores of its prefixes. Distinct pre-tokens are
inserted into a trie whose nodes store those scores, so a prefix shared by many words is scored only
once, and each word's terminal node stores its token count.
"""

import math
import re
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from fieldops.llm import pre_tokens
from fieldops.llm.arrays import row_sums
from fieldops.llm.columns import with_struct_fields
from fieldops.llm.workers import (
    make_batch_udf,
    get_or_build_cached,
    iter_slices,
    to_struct_array,
    valid_text,
)

DEFAULT_VOCABULARY = "piece_bpe_32k.model"

# SentencePiece's whitespace marker, and its penalty for an unknown character relative to the
# lowest-scoring piece.
_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0
_BYTES_PER_TRIE = 1 << 14


def count_tokens(
    documents: DataFrame, vocabulary: str = DEFAULT_VOCABULARY
) -> DataFrame:
    """Add ``n_pre_tokens``, ``n_tokens`` and ``log_prob`` for each text's most likely segmentation.

    ``vocabulary`` is a SentencePiece model file; see ``UnigramModel.of`` for how pieces are scored.
    Ties go to the segmentation with fewer tokens. Null or empty text yields zeros, and duplicate
    rows are counted independently. No shuffle is required.
    """
    spark = documents.sparkSession
    model_file = pre_tokens.broadcast_tokenizer(spark, vocabulary)

    def count_batch(texts: pa.Array) -> pa.Array:
        processor, cache = get_or_build_cached(_build_token_counter, model_file.value)
        normalized = [
            processor.normalize(text).replace(_SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        pre_token_stats, offsets = cache.look_up(pa.array(normalized, pa.string()))
        token_counts, scores = (
            row_sums(field.to_numpy(), offsets) for field in pre_token_stats.flatten()
        )
        return to_struct_array(
            n_pre_tokens=np.diff(offsets), n_tokens=token_counts, log_prob=scores
        )

    result_schema = "n_pre_tokens bigint, n_tokens bigint, log_prob double"
    count_udf = make_batch_udf(
        spark, count_batch, result_schema, pre_tokens.SLICE_BYTES
    )
    return with_struct_fields(documents, count_udf(valid_text()))


class UnigramModel:
    """Piece log-probabilities, plus the delimiters (``stops``) that no piece attaches to a word."""

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        if any(re.search("[^ ] ", piece) for piece in scores):
            raise ValueError(
                "The vocabulary has pieces that reach across the end of a word."
            )
        chars_after_letter = set(re.findall("(?s)(?<=[a-z]).", " ".join(scores)))
        self.stops = "".join(
            char for char in pre_tokens.DELIMITERS if char not in chars_after_letter
        )
        self.byte_fallback = byte_fallback
        self.unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        # Prefixes that are not pieces score -inf: a match can continue through them but not end there.
        prefixes = (piece[:stop] for piece in scores for stop in range(1, len(piece)))
        self.scores = dict.fromkeys(prefixes, -math.inf) | dict(scores)

    @classmethod
    def of(cls, processor: sentencepiece.SentencePieceProcessor) -> "UnigramModel":
        """Build a model from a SentencePiece processor. Unigram scores are used as is. BPE models
        only rank their pieces, so probabilities are derived from the ranks using Zipf's law.
        """
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        ids = range(processor.get_piece_size())
        scores = {
            processor.id_to_piece(piece_id).replace(
                _SPACE_MARK, " "
            ): processor.get_score(piece_id)
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        }
        if all(score.is_integer() for score in scores.values()):
            total = math.fsum(1 / rank for rank in range(1, len(scores) + 1))
            scores = {
                piece: -math.log(rank * total) for rank, piece in enumerate(scores, 1)
            }
        return cls(scores, byte_fallback=any(map(processor.is_byte, ids)))

    def unknown_tokens(self, character: str) -> int:
        """Return the number of tokens needed for an out-of-vocabulary character."""
        return len(character.encode()) if self.byte_fallback else 1


# Trie node for a prefix: its forward score, the token count of its best path, the partially matched
# pieces (each with the score and token count before it), and its children keyed by next character.
_Node = tuple[float, int, list[tuple[str, float, int]], dict[str, "_Node"]]


class PrefixTrie:
    """A trie of pre-tokens that runs the forward pass once per distinct prefix."""

    def __init__(self, model: UnigramModel):
        self._model = model
        self._root: _Node = 0.0, 0, [("", 0.0, 0)], {}
        self.scored_prefixes = 0

    def insert(self, pre_token: str) -> tuple[float, int]:
        """Insert a pre-token and return the score and token count at its terminal node.

        An oversized pre-token is scored in full, but stored only up to the trie's size limit.
        """
        node = self._root
        for character in pre_token[:_BYTES_PER_TRIE]:
            node = node[-1].get(character) or self._grow(node, character)
        for character in pre_token[_BYTES_PER_TRIE:]:
            node = self._grow((*node[:-1], {}), character)
        return node[:2]

    def _grow(self, parent: _Node, character: str) -> _Node:
        parent_score, parent_tokens, partial_matches, children = parent
        scores = self._model.scores
        best_score = -math.inf
        best_tokens = 0
        next_matches = []
        if scores.get(character, best_score) == best_score:
            best_score = parent_score + self._model.unknown_score
            best_tokens = parent_tokens + self._model.unknown_tokens(character)
        for prefix, score_before, tokens_before in partial_matches:
            piece = prefix + character
            if (score := scores.get(piece)) is not None:
                next_matches.append((piece, score_before, tokens_before))
                score += score_before
                if score > best_score or (
                    score == best_score and tokens_before < best_tokens
                ):
                    best_score, best_tokens = score, tokens_before + 1
        next_matches.append(("", best_score, best_tokens))
        self.scored_prefixes += 1
        children[character] = child = best_score, best_tokens, next_matches, {}
        return child


def _score_pre_tokens(model: UnigramModel, distinct: pa.Array) -> pa.Array:
    """Score pre-tokens in sorted order, so small tries reuse nearly as many prefixes as a large one."""
    order = pc.sort_indices(distinct).to_numpy()
    sorted_words = distinct.take(order)
    results = np.empty((len(distinct), 2))
    for batch_slice in iter_slices(sorted_words, _BYTES_PER_TRIE):
        words = sorted_words[batch_slice].to_numpy(zero_copy_only=False)
        results[order[batch_slice]] = list(map(PrefixTrie(model).insert, words))
    return to_struct_array(tokens=results[:, 1].astype(np.int64), score=results[:, 0])


def _build_token_counter(
    model_file: bytes,
) -> tuple[sentencepiece.SentencePieceProcessor, pre_tokens.PreTokenCache]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model_file)
    model = UnigramModel.of(processor)
    return processor, pre_tokens.PreTokenCache(
        partial(_score_pre_tokens, model), " ", model.stops
    )
