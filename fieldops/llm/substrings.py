"""Remove passages that appear in earlier documents, using content-defined chunking.

A rolling gear hash is computed over each text. In every sliding window of words, the word with the
lowest hash at its first byte starts a chunk (winnowing: Schleimer, Wilkerson and Aiken, 2003).
Boundaries depend only on local content, so an insertion affects only adjacent chunks, and every
window contains a boundary. Chunks are then deduplicated by digest.

A run of duplicate chunks does not cover the full passage, whose true boundaries lie inside the
neighbouring chunks. Matches are therefore extended outward, byte by byte, from the chunks near each
run boundary, using the longest match in any earlier text. Sorting the chunks' surrounding contexts
finds that match without a pairwise comparison.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    lpad,
    regexp_replace,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from fieldops.llm import arrays
from fieldops.llm.columns import (
    id_sort_key,
    let,
    text_version,
    unique_column_name,
    with_struct_fields,
)
from fieldops.llm.workers import make_batch_udf, map_batches, iter_slices, valid_text
from fieldops.operators.joins import join_on_salted_key, look_up
from fieldops.operators.skew import estimate_salt_counts
from fieldops.sources.scratch import materialize, release, transient_shuffles

MIN_WORDS = 50
WINDOW = 16

# In a 16-bit gear hash, each byte's contribution is shifted out after 16 more bytes.
_GEAR_TABLE = arrays.mix64(np.arange(256)).astype(np.uint16)
_GEAR_WINDOW = 16
# Maximum number of leading words in a passage whose hashes still depend on the preceding text.
_HASH_WARMUP_WORDS = _GEAR_WINDOW // 2
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_SPAN_COLUMNS = ["start", "stop", "reach_before", "reach_after"]
_TEXT_KEY = ["owner", "version"]
# Each context is prefixed with a label: the chunk's digest plus one byte for the direction.
_LABEL_BYTES = 9
_RESULT_SCHEMA = """text string, removed_chars bigint,
    removed_spans array<struct<start: bigint, stop: bigint>>, source_ids array<bigint>"""
_WORD = re.compile(rb"\S+")


def remove_repeated_passages(
    documents: DataFrame, min_words: int = MIN_WORDS, window: int = WINDOW
) -> DataFrame:
    """Remove spans of at least ``min_words`` from ``text`` that occur in documents with lower ids.

    A span may consist of several consecutive earlier passages, e.g. when a copy omits a word. Only
    whole words are removed, along with their trailing whitespace. Adds ``removed_chars``,
    ``removed_spans`` (code point offsets into the original text, ``stop`` exclusive) and
    ``source_ids`` (the earliest documents containing the first and last chunk of each removed run).

    Chunks are between half a ``window`` and a full ``window`` of words long. Any passage of
    ``2 * window + 8`` words contains a complete chunk, however short or repetitive its words are.
    Line breaks and tabs match spaces, so rewrapped passages are still detected.

    Null text stays null. Rows with the same id, including a null id, are not considered earlier
    than one another, so repetition within a single document is preserved.
    """
    if window < 2 or min_words < 2 * window + _HASH_WARMUP_WORDS:
        raise ValueError(
            "window must be at least 2, and min_words at least 2 * window + 8."
        )
    keyed_docs = documents.select(
        id_sort_key().alias("owner"),
        text_version().alias("version"),
        struct("*").alias("row"),
    )
    with transient_shuffles(documents.sparkSession):
        shared_chunks = _find_shared_chunks(_chunk_documents(keyed_docs, window))
        run_boundaries = materialize(_find_run_boundaries(shared_chunks, window))
        boundary_chunks = materialize(
            _find_boundary_occurrences(shared_chunks, run_boundaries)
        )
    release(shared_chunks)
    match_extents = (
        _find_match_extents(
            _extract_contexts(keyed_docs.join(boundary_chunks, _TEXT_KEY))
        )
        .groupBy(_TEXT_KEY)
        .agg(sort_array(collect_set(struct("at", "to"))).alias("reaches"))
    )
    doc_matches = (
        run_boundaries.groupBy(_TEXT_KEY)
        .agg(sort_array(collect_list(struct("at", "source"))).alias("ends"))
        .join(match_extents, _TEXT_KEY, "left")
    )

    def remove_spans(*columns: pa.Array) -> list[tuple]:
        rows = zip(*(column.to_pylist() for column in columns), strict=True)
        return [
            _cut(content or b"", bounds or [], extents or [], min_words)
            for content, bounds, extents in rows
        ]

    # Send only texts with duplicate chunks to the Python worker.
    content = when(isnotnull("ends"), _text_bytes(col("row")))
    result = make_batch_udf(documents.sparkSession, remove_spans, _RESULT_SCHEMA)(
        content, "ends", "reaches"
    )
    temp_col = unique_column_name(documents, "_cut")
    rows = keyed_docs.join(doc_matches, _TEXT_KEY, "left").select(
        "row.*", result.alias(temp_col)
    )
    output_struct = col(temp_col).withField(
        "text", coalesce(f"{temp_col}.text", "text")
    )
    return with_struct_fields(rows, output_struct).drop(temp_col)


def find_chunk_spans(content: bytes, window: int = WINDOW) -> np.ndarray:
    """Return a four-row array: chunk start and stop offsets, and the number of bytes a passage can
    extend before and after each chunk without containing another. Words must be space-separated.

    A chunk shorter than half a window is extended to overlap its neighbour, since very short chunks
    would match other texts by chance. A text shorter than half a window produces no chunks.
    """
    data = np.frombuffer(content, np.uint8)
    is_word_start = data != ord(" ")
    is_word_start[1:] &= data[:-1] == ord(" ")
    word_offsets = np.flatnonzero(is_word_start)
    min_chunk_words = window // 2
    if len(word_offsets) < min_chunk_words:
        return np.empty((len(_SPAN_COLUMNS), 0), np.int32)

    boundaries = _sliding_argmin(_gear_hashes(data)[word_offsets], window)
    start_words = np.unique(
        np.minimum(np.append(boundaries, 0), len(word_offsets) - min_chunk_words)
    )
    end_words = np.maximum(
        np.append(start_words[1:], len(word_offsets)), start_words + min_chunk_words
    )
    context_words = window + _HASH_WARMUP_WORDS
    bounds = [
        start_words - context_words,
        start_words,
        end_words,
        end_words + context_words,
    ]
    before, start, stop, after = np.append(word_offsets, len(content)).take(
        bounds, mode="clip"
    )
    return np.array([start, stop, start - before, after - stop], np.int32)


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[byte]`` at every offset, vectorized by window doubling."""
    hashes, width = _GEAR_TABLE.take(data), 1
    while width < _GEAR_WINDOW:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes


def _sliding_argmin(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, taking the first on ties."""
    minima = hashes.astype(np.int64) << 32 | np.arange(len(hashes))
    width = 1
    while width < window:
        step = min(width, window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return minima & 0xFFFFFFFF


def _text_bytes(row: Column) -> Column:
    return valid_text(row["text"]).cast("binary")


def _chunk_documents(keyed_docs: DataFrame, window: int) -> DataFrame:
    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for rows in map(batch.__getitem__, iter_slices(batch["content"])):
                spans_by_doc, digests = [], []
                for content in rows["content"].to_pylist():
                    normalized = content.translate(_WHITESPACE_TO_SPACE)
                    spans_by_doc.append(find_chunk_spans(normalized, window))
                    spans = zip(*spans_by_doc[-1][:2].tolist(), strict=True)
                    digests += [
                        xxh3_64_intdigest(normalized[start:stop])
                        for start, stop in spans
                    ]
                chunk_counts = [doc_spans.shape[1] for doc_spans in spans_by_doc]
                keys = [
                    np.repeat(rows[name].to_numpy(), chunk_counts) for name in _TEXT_KEY
                ]
                yield [
                    *keys,
                    *np.hstack(spans_by_doc),
                    np.array(digests, np.uint64).view(np.int64),
                ]

    schema = f"owner bigint, version bigint, {' int, '.join(_SPAN_COLUMNS)} int, digest bigint"
    return map_batches(
        keyed_docs.select(*_TEXT_KEY, _text_bytes(col("row")).alias("content")),
        chunk_partition,
        schema,
    )


def _find_shared_chunks(chunks: DataFrame) -> DataFrame:
    """Return chunks that occur in multiple documents, with the lowest document id as ``source``."""
    chunks = materialize(chunks)
    sources = materialize(
        chunks.groupBy("digest")
        .agg(F.min("owner").alias("source"), F.max("owner").alias("latest"))
        .filter(col("source") < col("latest"))
        .drop("latest")
    )
    # Both sides grow with the corpus, so use the same join strategy regardless of input size.
    row_id = [*_TEXT_KEY, "start"]
    salt_counts = estimate_salt_counts(chunks, ["digest"], row_id)
    shared_chunks = materialize(
        join_on_salted_key(chunks, sources, ["digest"], row_id, salt_counts, "inner")
    )
    release(chunks, sources)
    return shared_chunks


def _find_run_boundaries(shared_chunks: DataFrame, window: int) -> DataFrame:
    """Return the head and tail of each run of duplicate chunks, with nearby digests in ``near``.

    ``near`` covers every chunk whose context extends past the boundary. The outermost chunk is not
    enough: a text containing the full passage may be chunked differently near the passage's edge.
    """
    context_words = window + _HASH_WARMUP_WORDS

    def find_boundaries(chunks: Column, is_head: bool) -> Column:
        def is_boundary(index: Column) -> Column:
            left = index - 1 if is_head else index
            has_gap = get(chunks, left)["stop"] < get(chunks, left + 1)["start"]
            return coalesce(has_gap, lit(True))

        def build_boundary(index: Column) -> Column:
            offset = get(chunks, index)["start" if is_head else "stop"]
            if is_head:
                candidates = F.slice(chunks, index + 1, context_words)
                nearby = F.filter(
                    candidates, lambda chunk: chunk.start - chunk.reach_before < offset
                )
            else:
                count = least(index + 1, lit(context_words))
                candidates = F.slice(chunks, index + 2 - count, count)
                nearby = F.filter(
                    candidates, lambda chunk: chunk.stop + chunk.reach_after > offset
                )
            return struct(
                offset.alias("at"),
                lit(is_head).alias("is_head"),
                get(chunks, index)["source"].alias("source"),
                nearby["digest"].alias("near"),
            )

        return transform(
            F.filter(sequence(lit(0), size(chunks) - 1), is_boundary), build_boundary
        )

    sorted_chunks = sort_array(collect_set(struct(*_SPAN_COLUMNS, "digest", "source")))
    boundaries = let(
        sorted_chunks,
        lambda chunks: concat(
            find_boundaries(chunks, True), find_boundaries(chunks, False)
        ),
    )
    return (
        shared_chunks.filter(col("owner") > col("source"))
        .groupBy(_TEXT_KEY)
        .agg(boundaries.alias("ends"))
        .select(*_TEXT_KEY, inline("ends"))
    )


def _find_boundary_occurrences(
    shared_chunks: DataFrame, run_boundaries: DataFrame
) -> DataFrame:
    """For each text, collect the chunks whose digest occurs near a run boundary in any text."""
    sides_by_digest = (
        run_boundaries.select(explode("near").alias("digest"), "is_head")
        .groupBy("digest")
        .agg(collect_set("is_head").alias("sides"))
    )
    row_id = [*_TEXT_KEY, "start"]
    salt_counts = estimate_salt_counts(shared_chunks, ["digest"], row_id)
    offset = when(col("is_head"), col("start")).otherwise(col("stop"))
    length = when(col("is_head"), col("reach_before")).otherwise(col("reach_after"))
    chunk = struct("digest", "is_head", offset.alias("at"), length.alias("length"))
    return (
        join_on_salted_key(
            shared_chunks, sides_by_digest, ["digest"], row_id, salt_counts, "inner"
        )
        .withColumn("is_head", explode("sides"))
        .filter(length > 0)
        .groupBy(_TEXT_KEY)
        .agg(collect_set(chunk).alias("wanted"))
    )


def _extract_contexts(docs_with_chunks: DataFrame) -> DataFrame:
    """Build each ``wanted`` chunk's ``context``: a label plus the adjacent text, read outward."""

    def build_context(content: Column, chunk: Column) -> Column:
        start = when(chunk.is_head, chunk.at - chunk.length).otherwise(chunk.at)
        adjacent_text = substring(content, start + 1, chunk.length).cast("string")
        outward_text = when(chunk.is_head, reverse(adjacent_text)).otherwise(
            adjacent_text
        )
        step = when(chunk.is_head, -1).otherwise(1)
        context = concat(
            unhex(lpad(F.hex(chunk.digest), 16, "0")),
            when(chunk.is_head, lit(b"<")).otherwise(lit(b">")),
            regexp_replace(outward_text, r"[\t-\r]", " ").cast("binary"),
        )
        return struct(
            chunk.at.alias("at"), step.alias("step"), context.alias("context")
        )

    def build_row_contexts(row: Column) -> Column:
        return let(
            _text_bytes(row),
            lambda content: transform("wanted", lambda c: build_context(content, c)),
        )

    # Referencing the whole row prevents column pruning, so this join and the one that removes the
    # spans reuse the same shuffle of the corpus.
    return docs_with_chunks.select(
        *_TEXT_KEY, inline(let(col("row"), build_row_contexts))
    )


def _find_match_extents(contexts: DataFrame) -> DataFrame:
    """For each chunk edge ``at``, find the offset ``to`` where the longest earlier match ends.

    Contexts are compared in sorted batches, so a frequent chunk is spread over many tasks. No
    context outside a batch shares a longer prefix with a row than the batch's first or last row
    does. Only the few rows without an earlier match that long in their own batch keep their
    contexts for a second comparison across batches.
    """
    passthrough_cols = [*_TEXT_KEY, "at", "step"]

    def match_within_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in filter(len, batches):
            texts = batch["context"].to_pylist()
            match_lengths = _earlier_match_lengths(texts, batch["owner"].to_pylist())
            unresolved = [
                text if _can_extend_match(text, length, texts[0], texts[-1]) else None
                for text, length in zip(texts, match_lengths, strict=True)
            ]
            yield [
                *(batch[name].to_numpy() for name in passthrough_cols),
                match_lengths,
                unresolved,
            ]

    def to_extents(
        rows: pa.RecordBatch | pa.Table, cross_batch_lengths: list[int] | int = 0
    ) -> list:
        doc_ids, versions, offsets, steps, match_lengths = (
            rows[name].to_numpy() for name in [*passthrough_cols, "agreed"]
        )
        lengths = (
            np.maximum(match_lengths, cross_batch_lengths).astype(np.int32)
            - _LABEL_BYTES
        )
        return [
            column[lengths > 0]
            for column in (doc_ids, versions, offsets, offsets + steps * lengths)
        ]

    def match_across_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        unresolved = []
        for batch in batches:
            unresolved.append(batch.filter(batch["context"].is_valid()))
            yield to_extents(batch.filter(batch["context"].is_null()))
        if any(map(len, unresolved)):
            rows = pa.Table.from_batches(unresolved).sort_by("context")
            texts = rows["context"].to_pylist()
            doc_ids = rows["owner"].to_pylist()
            yield to_extents(rows, _earlier_match_lengths(texts, doc_ids))

    sort_cols = ["context", *_TEXT_KEY, "at"]
    key_schema = "owner bigint, version bigint, at int"
    sorted_contexts = contexts.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    matches = map_batches(
        sorted_contexts,
        match_within_batches,
        f"{key_schema}, step int, agreed int, context binary",
    )
    label_hash = xxhash64(substring("context", 1, _LABEL_BYTES))
    repartitioned = matches.repartition(
        when(isnull("context"), xxhash64(*passthrough_cols)).otherwise(label_hash)
    )
    return map_batches(repartitioned, match_across_batches, f"{key_schema}, to int")


def _earlier_match_lengths(contexts: list[bytes], doc_ids: list[int]) -> list[int]:
    """Return each context's longest common prefix length with any context from a lower document id.

    Contexts must be sorted, so that the best match is the nearest such context on either side. The
    label always counts as matching.
    """
    lengths = [_LABEL_BYTES] * len(contexts)
    indices = range(len(contexts))
    for scan_order in (indices, reversed(indices)):
        stack = []
        for i in scan_order:
            while stack and doc_ids[stack[-1]] >= doc_ids[i]:
                stack.pop()
            if stack:
                lengths[i] = max(
                    lengths[i], _common_prefix_length(contexts[i], contexts[stack[-1]])
                )
            stack.append(i)
    return lengths


def _can_extend_match(context: bytes, length: int, first: bytes, last: bytes) -> bool:
    prefix = context[: length + 1]
    return len(context) > length and (
        first.startswith(prefix) or last.startswith(prefix)
    )


def _cut(
    content: bytes, boundaries: list[dict], extents: list[dict], min_words: int
) -> tuple:
    """Remove long duplicate spans and return the new text (None if unchanged) and removal details."""
    kept_parts = []
    spans = []
    source_ids = set()
    byte_offset = 0
    char_offset = 0
    for start, stop, run_sources in _extend_and_merge_runs(
        content, boundaries, extents
    ):
        # Scan one extra byte on each side to detect partial words at the edges.
        words = [
            word.span() for word in _WORD.finditer(content, max(start - 1, 0), stop + 1)
        ]
        words = [(begin, end) for begin, end in words if start <= begin and end <= stop]
        if not words or len(words) < min_words:
            continue
        next_word = _WORD.search(content, words[-1][1])
        start, stop = words[0][0], next_word.start() if next_word else len(content)
        kept_parts.append(content[byte_offset:start].decode())
        char_start = char_offset + len(kept_parts[-1])
        byte_offset = stop
        char_offset = char_start + len(content[start:stop].decode())
        spans.append((char_start, char_offset))
        source_ids |= run_sources
    text = "".join(kept_parts) + content[byte_offset:].decode() if spans else None
    return text, sum(stop - start for start, stop in spans), spans, sorted(source_ids)


def _extend_and_merge_runs(
    content: bytes, boundaries: list[dict], extents: list[dict]
) -> list[tuple[int, int, set[int]]]:
    """Extend each run as far as any earlier text matches, then merge runs that touch or overlap."""
    merged = []
    edges = [extent["at"] for extent in extents]
    for head, tail in zip(boundaries[::2], boundaries[1::2], strict=True):
        run_extents = extents[
            bisect_left(edges, head["at"]) : bisect_right(edges, tail["at"])
        ]
        offsets = [head["at"], tail["at"], *(extent["to"] for extent in run_extents)]
        start, stop = min(offsets), max(offsets)
        # Skip UTF-8 continuation bytes: a partially matched character is not a match.
        while content[start] & 0xC0 == 0x80:
            start += 1
        sources = {head["source"], tail["source"]}
        while merged and merged[-1][1] >= start:
            prev_start, prev_stop, prev_sources = merged.pop()
            start = min(start, prev_start)
            stop = max(stop, prev_stop)
            prev_sources |= sources
            sources = prev_sources
        merged.append((start, stop, sources))
    return merged


def _common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the common prefix in bytes."""
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (diff_bits.bit_length() + 7) // 8
