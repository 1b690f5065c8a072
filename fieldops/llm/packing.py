"""Best-fit packing of documents into training sequences, splitting only those that are too long.

``split_into_pieces`` tokenizes, ``assign_pieces_to_sequences`` assigns each piece a sequence and
offset, and ``assemble_sequences`` concatenates them. Token ids are stored as little-endian uint32
bytes.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from fieldops.llm import pre_tokens
from fieldops.llm.columns import unique_column_name
from fieldops.llm.packing_plan import Slot, plan_sequences, assign_slots
from fieldops.llm.word_ids import WordEncoder
from fieldops.llm.workers import (
    get_or_build_cached,
    map_batches,
    iter_slices,
    valid_text,
)
from fieldops.operators.skew import get_shuffle_partitions
from fieldops.sources.literals import literal_frame
from fieldops.sources.scratch import materialize

DEFAULT_TOKENIZER = "word_bpe_49k.json"
CAPACITY = 2048

_ID_BYTES = 4
_SHARDS_PER_TASK = 4
_PIECE_SCHEMA = (
    "doc_id bigint, copy int, piece int, start bigint, length bigint, token_ids binary"
)


def pack_documents(
    documents: DataFrame,
    tokenizer: str = DEFAULT_TOKENIZER,
    capacity: int = CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Return one row per document piece, with its ``token_ids``, ``sequence_id`` and ``offset``."""
    return assign_pieces_to_sequences(
        split_into_pieces(documents, tokenizer, capacity, end_id), capacity
    )


def split_into_pieces(
    documents: DataFrame,
    tokenizer: str = DEFAULT_TOKENIZER,
    capacity: int = CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of up to ``capacity`` tokens.

    ``piece`` is a zero-based index and ``start`` is the piece's token offset in the document. Only
    the last piece can be shorter than ``capacity``. Null or empty text yields one piece containing
    ``end_id``. Rows with duplicate or null ids are all packed; ``copy`` distinguishes those in the
    same batch slice. Other columns are dropped.

    ``tokenizer`` is a ``tokenizers`` file. Each word is encoded and cached with its leading
    whitespace, so the tokenizer must split on whitespace and punctuation.
    """
    definition = pre_tokens.broadcast_tokenizer(documents.sparkSession, tokenizer)
    end_bytes = end_id.to_bytes(_ID_BYTES, "little")

    def iter_pieces(batch: pa.RecordBatch) -> Iterator[tuple]:
        copy_counts = Counter()
        encoded = _encode(
            get_or_build_cached(_build_encoder, definition.value), batch["text"]
        )
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
            ids += end_bytes
            for piece, byte_offset in enumerate(
                range(0, len(ids), capacity * _ID_BYTES)
            ):
                chunk = ids[byte_offset : byte_offset + capacity * _ID_BYTES]
                yield doc_id, copy_counts[doc_id], piece, piece * capacity, len(
                    chunk
                ) // _ID_BYTES, chunk
            copy_counts[doc_id] += 1

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for rows in iter_slices(batch["text"], pre_tokens.SLICE_BYTES):
                yield list(zip(*iter_pieces(batch[rows]), strict=True))

    return map_batches(
        documents.select("doc_id", valid_text().alias("text")),
        split_batches,
        _PIECE_SCHEMA,
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = CAPACITY
) -> DataFrame:
    """Add contiguous, zero-based ``sequence_id`` and ``offset`` to ``split_into_pieces`` output.

    The packing plan is built from the corpus-wide length histogram, which has at most ``capacity``
    entries. Pieces of equal length are assigned to slots in a deterministic pseudo-random order.
    All other columns go through one shuffle, so drop ``token_ids`` first if only the layout is
    needed.
    """
    pieces = materialize(pieces)
    counts = dict(pieces.groupBy("length").count().take(capacity + 1))
    schema = ", ".join(f"{name} bigint" for name in Slot._fields)
    slots = literal_frame(
        pieces.sparkSession, assign_slots(plan_sequences(counts, capacity)), schema
    )

    rank_name = unique_column_name(pieces, "_rank")
    slot_name = unique_column_name(pieces, "_slot")
    rank, slot = col(rank_name), col(slot_name)
    join_condition = (col("length") == slot["length"]) & rank.between(
        slot.first_rank, slot.last_rank
    )
    rank_in_slot = rank - slot.first_rank
    position_columns = {
        "sequence_id": slot.first_sequence
        + call_function("div", rank_in_slot, slot.per_sequence),
        "offset": slot.first_offset + rank_in_slot % slot.per_sequence * slot["length"],
    }
    return (
        _rank_within_length(pieces, counts, rank_name)
        .join(broadcast(slots.select(struct("*").alias(slot_name))), join_condition)
        .withColumns(position_columns)
        .drop(rank_name, slot_name)
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``token_ids`` and document boundaries in ``pieces``."""
    piece = struct("offset", "length", "doc_id", "piece").alias("piece")
    sorted_parts = sort_array(collect_list(struct(piece, "token_ids"))).alias("parts")
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(sorted_parts)
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            col("parts.piece").alias("pieces"),
        )
    )


def _rank_within_length(
    pieces: DataFrame, counts: dict[int, int], rank_name: str
) -> DataFrame:
    """Add a zero-based rank within each length, sharding frequent lengths to limit skew.

    There are at most four shards per shuffle partition, plus one per length.
    """
    shard_size = (
        sum(counts.values()) // (_SHARDS_PER_TASK * get_shuffle_partitions(pieces)) + 1
    )
    shard_counts = (
        counts.get(length, 0) // shard_size + 1
        for length in range(max(counts, default=0) + 1)
    )
    num_shards = expr(f"array({', '.join(map(str, shard_counts))})[length]")
    shard_id = pmod(xxhash64("doc_id", "copy", "piece"), num_shards)

    shard_name = unique_column_name(pieces, "_shard")
    offset_name = unique_column_name(pieces, "_sizes")
    pieces = pieces.withColumn(shard_name, shard_id)
    rows_before = F.sum("count").over(
        Window.partitionBy("length").orderBy(shard_name)
    ) - col("count")
    shard_offsets = (
        pieces.groupBy("length", shard_name)
        .count()
        .select(
            struct("length", shard_name, rows_before.alias("before")).alias(offset_name)
        )
    )
    shard_offset = col(offset_name)
    same_shard = [col(key) == shard_offset[key] for key in ("length", shard_name)]
    shard_window = Window.partitionBy("length", shard_name).orderBy(
        "doc_id", "copy", "piece"
    )
    return (
        pieces.withColumn(rank_name, row_number().over(shard_window) - 1)
        .join(broadcast(shard_offsets), same_shard)
        .withColumn(rank_name, col(rank_name) + shard_offset.before)
        .drop(shard_name, offset_name)
    )


def _encode(encoder: WordEncoder, texts: pa.Array) -> Iterator[bytes]:
    for rows in iter_slices(texts):
        ids, bounds = encoder.encode(texts[rows])
        ids = ids.astype("<u4", copy=False)
        yield from (
            ids[start:stop].tobytes() for start, stop in pairwise(bounds.tolist())
        )


def _build_encoder(definition: bytes) -> WordEncoder:
    """Build the encoder here, as workers only cache objects built by the running operator's module."""
    return WordEncoder(definition)
