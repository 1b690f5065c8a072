import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fieldops.llm import packing
from fieldops.llm.packing_plan import plan_sequences
from fieldops.llm.queries import packed_layout
from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_records


def reference_pieces(rows, capacity: int) -> list[tuple]:
    path = Path(os.environ["TOKENIZER_DIR"], packing.DEFAULT_TOKENIZER)
    tokenizer = Tokenizer.from_file(str(path))
    pieces = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            pieces.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    return pieces


def validate_and_count_sequences(packed_rows: list, capacity: int) -> int:
    lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values()) <= capacity and sorted(lengths) == list(
        range(len(lengths))
    )
    return len(lengths)


def count_planned_sequences(counts: dict[int, int], capacity: int) -> int:
    return sum(pattern.sequences for pattern in plan_sequences(counts, capacity))


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 6) | st.integers(1, 10**12)))
def test_plan_assigns_each_piece_once_within_capacity(counts):
    assigned_counts, num_half_empty = Counter(), 0
    for free_space, contents, num_sequences in plan_sequences(counts, 40):
        assert (
            num_sequences > 0
            and free_space == 40 - sum(length * n for length, n in contents) >= 0
        )
        num_half_empty += num_sequences * (free_space >= 20)
        for length, num_pieces in contents:
            assigned_counts[length] += num_pieces * num_sequences
    assert assigned_counts == counts and num_half_empty <= 1


def test_exact_pairs_and_triples_beat_best_fit_on_its_worst_case():
    """Best-fit decreasing needs 11 sequences for every 9 in the optimal packing of this input."""
    scale = 10**9
    assert (
        count_planned_sequences(
            {51: 6 * scale, 27: 6 * scale, 26: 6 * scale, 23: 12 * scale}, 100
        )
        == 9 * scale
    )


def test_piece_is_not_paired_with_itself():
    assert count_planned_sequences({5: 1, 7: 1}, 10) == 2


def test_edge_case_pieces_match_tokenizer_and_assemble_into_sequences(spark):
    boundary_rows = [(20 + n, "a " * n) for n in (62, 63, 64, 127)]
    rows = edge_case_rows() + boundary_rows + [(99, "one row, many times")] * 300
    packed_df = packing.pack_documents(
        with_clashing_columns(documents(spark, rows)), capacity=64
    )

    packed_rows = packed_df.collect()
    assert_same_rows(
        [
            (row.doc_id, row.piece, row.start, row.length, row.token_ids)
            for row in packed_rows
        ],
        reference_pieces(rows, 64),
    )
    sequences = dict(
        packing.assemble_sequences(packed_df)
        .select("sequence_id", "token_ids")
        .collect()
    )
    assert len(sequences) == validate_and_count_sequences(packed_rows, 64)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.token_ids)
        for row in packed_rows
    )


def test_sample_packs_into_minimum_number_of_sequences(spark, sample):
    texts = [(row["doc_id"], row["text"]) for row in read_records(sample, "documents")]
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in reference_pieces(texts, 2048)
    ]

    packed_rows = packed_layout(spark, sample).collect()

    assert_same_rows([row[:5] for row in packed_rows], expected)
    assert validate_and_count_sequences(packed_rows, 2048) == -(
        -sum(row.length for row in packed_rows) // 2048
    )


def test_layout_is_independent_of_partitioning(spark):
    rows = [(n, generate_prose(n, n % 9)) for n in range(200)]
    expected_df, actual_df = (
        packing.pack_documents(documents(spark, rows, n), capacity=32) for n in (1, 5)
    )
    assert_same_rows(expected_df, actual_df)


def test_empty_input_returns_no_pieces(spark):
    assert packing.pack_documents(documents(spark, [])).collect() == []
