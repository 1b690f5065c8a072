"""Document fingerprints that can be subtracted to find the paragraphs changed between versions.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011) of
paragraph digests. Each digest is hashed to one cell in each of three subtables. A cell stores a
count, the XOR of its digests and the XOR of their checksums. Subtracting two tables cancels the
shared paragraphs. The difference is decoded by peeling: a pure cell holds exactly one digest, and
removing that digest from its other cells can make them pure in turn.

Paragraphs are the distinct non-blank lines of a text, with surrounding whitespace trimmed. All
operations are column expressions, evaluated per row in the JVM without a shuffle. Tables are
sparse, so the cost scales with the text rather than the table width.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    array_size,
    coalesce,
    concat,
    concat_ws,
    conv,
    flatten,
    get,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    try_divide,
    when,
    xxhash64,
)

from fieldops.llm.columns import let, text_or_empty, with_struct_fields

# Cells per subtable in a stored fingerprint. About twice as many differing digests can be decoded.
WIDTH = 16

_NUM_HASHES = 3
_WIDTH_GROWTH_FACTOR = 4
_MAX_ATTEMPTS = 16
_MAX_PEEL_ROUNDS = 32
_CELL_FIELDS = "cell", "count", "digests", "checks"
_WHITESPACE = " \t\r\f\v"


def fingerprint_documents(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """Add a ``fingerprint`` column whose size is bounded regardless of text length.

    Identical texts have the same fingerprint. So do null, empty and blank texts, and texts that
    differ only in paragraph order or duplicate paragraphs.
    """
    return documents.withColumn("fingerprint", fingerprint("text", width))


def compare_versions(
    versions: DataFrame, old: str = "text", new: str = "new_text", width: int = WIDTH
) -> DataFrame:
    """Compare two text columns and add the ``version_difference`` fields as columns."""
    return with_struct_fields(versions, version_difference(old, new, width))


def paragraph_digests(text: Column | str) -> Column:
    """Return the 64-bit digest of each paragraph, computed with Spark's ``xxhash64``."""
    lines = split(text_or_empty(text), "\n")
    trimmed = transform(lines, lambda line: trim(line, lit(_WHITESPACE)))
    return array_distinct(transform(array_remove(trimmed, ""), lambda p: xxhash64(p)))


def fingerprint(text: Column | str, width: int = WIDTH) -> Column:
    """Serialize a text's IBLT as its width, then ``cell:count:digests:checks`` entries in hex."""
    cells = transform(
        _build_iblt(paragraph_digests(text), _long_literal(width)).cells,
        lambda cell: concat_ws(":", *(F.hex(cell[field]) for field in _CELL_FIELDS)),
    )
    return concat_ws(" ", lit(str(width)), cells)


def fingerprint_difference(old: Column | str, new: Column | str) -> Column:
    """Diff two stored fingerprints without the original texts and return a struct.

    ``removed`` and ``added`` are the sorted digests of paragraphs found only in the old or new
    version, respectively. ``likeness`` is the Jaccard similarity of the paragraph sets, or 1 if
    both are empty. All three are null and ``decoded`` is false if the difference is too large for
    the width, the widths differ, or either fingerprint is null.
    """
    same_width = substring_index(old, " ", 1) == substring_index(new, " ", 1)
    return _diff_iblts(
        when(same_width, _parse_fingerprint(old)), _parse_fingerprint(new)
    )


def version_difference(
    old: Column | str, new: Column | str, width: int = WIDTH
) -> Column:
    """Return the ``fingerprint_difference`` of two texts and the ``width`` that decoded it.

    Each time decoding fails, both texts are fingerprinted again at four times the width.
    """

    def diff_at_width(digests: Column, table_width: Column) -> Column:
        tables = _build_iblt(digests[0], table_width), _build_iblt(
            digests[1], table_width
        )
        return let(
            _diff_iblts(*tables), lambda diff: diff.withField("width", table_width)
        )

    def diff_with_retries(digests: Column) -> Column:
        return aggregate(
            array(
                *(
                    _long_literal(width * _WIDTH_GROWTH_FACTOR**retry)
                    for retry in range(_MAX_ATTEMPTS)
                )
            ),
            _build_diff_result(
                lit(False), _empty_digests(), _empty_digests(), 0
            ).withField("width", _long_literal(0)),
            lambda acc, table_width: when(acc.decoded, acc).otherwise(
                diff_at_width(digests, table_width)
            ),
        )

    return let(array(paragraph_digests(old), paragraph_digests(new)), diff_with_retries)


def _build_iblt(digests: Column, width: Column) -> Column:
    return struct(
        width.alias("width"),
        _sum_by_cell(_cell_updates(digests, 1, width)).alias("cells"),
    )


def _parse_fingerprint(serialized: Column | str) -> Column:
    def parse_cell(hex_values: Column) -> Column:
        signed_values = (
            conv(hex_values[idx], 16, -10) for idx in range(len(_CELL_FIELDS))
        )
        return _build_cell(*(value.cast("bigint") for value in signed_values))

    entries = F.filter(split(serialized, " "), lambda entry: entry.contains(":"))
    cells = transform(transform(entries, lambda entry: split(entry, ":")), parse_cell)
    width = substring_index(serialized, " ", 1).cast("bigint")
    return struct(width.alias("width"), cells.alias("cells"))


def _diff_iblts(old: Column, new: Column) -> Column:
    def subtract_and_decode(old: Column) -> Column:
        negated = transform(
            new.cells, lambda cell: cell.withField("count", -cell["count"])
        )
        total_count = aggregate(
            old.cells["count"], _long_literal(0), lambda acc, count: acc + count
        )
        return _peel(
            _sum_by_cell(concat(old.cells, negated)),
            old.width,
            total_count / _NUM_HASHES,
        )

    return let(old, subtract_and_decode)


def _peel(cells: Column, width: Column, num_old_paragraphs: Column) -> Column:
    """Decode an IBLT by peeling all pure cells each round, stopping when a round finds none."""

    def build_state(
        remaining: Column, removed: Column, added: Column, done: Column
    ) -> Column:
        fields = {"left": remaining, "removed": removed, "added": added, "done": done}
        return struct(*(value.alias(name) for name, value in fields.items()))

    def peel_digests(state: Column, removed: Column, added: Column) -> Column:
        inverse_updates = _cell_updates(removed, -1, width), _cell_updates(
            added, 1, width
        )
        return build_state(
            _sum_by_cell(concat(state.left, *inverse_updates)),
            concat(state.removed, removed),
            concat(state.added, added),
            array_size(removed) + array_size(added) == 0,
        )

    def run_round(state: Column, _: Column) -> Column:
        pure_digests = array(
            _pure_cell_digests(state.left, 1), _pure_cell_digests(state.left, -1)
        )
        return when(state.done, state).otherwise(
            let(pure_digests, lambda d: peel_digests(state, d[0], d[1]))
        )

    def finish(state: Column) -> Column:
        decoded = array_size(state.left).eqNullSafe(0)
        return _build_diff_result(
            decoded, state.removed, state.added, num_old_paragraphs
        )

    initial_state = build_state(cells, _empty_digests(), _empty_digests(), lit(False))
    return aggregate(
        sequence(lit(1), lit(_MAX_PEEL_ROUNDS)), initial_state, run_round, finish
    )


def _pure_cell_digests(cells: Column, count: int) -> Column:
    def is_pure(cell: Column) -> Column:
        return (cell["count"] == count) & (cell.checks == _checksum(cell.digests))

    return array_distinct(F.filter(cells, is_pure).digests)


def _build_diff_result(
    decoded: Column, removed: Column, added: Column, num_old_paragraphs: Column | int
) -> Column:
    intersection_size = num_old_paragraphs - array_size(removed)
    union_size = num_old_paragraphs + array_size(added)
    return struct(
        decoded.alias("decoded"),
        when(decoded, sort_array(removed)).alias("removed"),
        when(decoded, sort_array(added)).alias("added"),
        when(
            decoded, coalesce(try_divide(intersection_size, union_size), lit(1.0))
        ).alias("likeness"),
    )


def _cell_updates(digests: Column, count: int, width: Column) -> Column:
    """Return the cell updates that insert (count 1) or delete (-1) each digest in each subtable."""

    def build_update(digest: Column, subtable: int) -> Column:
        cell_idx = subtable * width + pmod(xxhash64(digest, lit(subtable)), width)
        return _build_cell(cell_idx, _long_literal(count), digest, _checksum(digest))

    def build_digest_updates(digest: Column) -> Column:
        return array(
            *(build_update(digest, subtable) for subtable in range(_NUM_HASHES))
        )

    return flatten(transform(digests, build_digest_updates))


def _sum_by_cell(entries: Column) -> Column:
    """Aggregate entries by cell and drop the cells that cancel to zero."""

    def merge_entry(acc: Column, entry: Column) -> Column:
        xor_sums = (
            acc[field].bitwiseXOR(entry[field]) for field in ("digests", "checks")
        )
        return _build_cell(entry.cell, acc["count"] + entry["count"], *xor_sums)

    def sum_groups(sorted_entries: Column, group_ends: Column) -> Column:
        def sum_group(group_end: Column, group_idx: Column) -> Column:
            indices = sequence(
                coalesce(get(group_ends, group_idx - 1) + 1, lit(0)), group_end
            )
            empty_cell = _build_cell(*(_long_literal(0) for _ in _CELL_FIELDS))
            return aggregate(
                indices,
                empty_cell,
                lambda acc, idx: merge_entry(acc, sorted_entries[idx]),
            )

        return transform(group_ends, sum_group)

    def aggregate_sorted(sorted_entries: Column) -> Column:
        def mark_group_end(entry: Column, idx: Column) -> Column:
            return when(~entry.cell.eqNullSafe(get(sorted_entries, idx + 1).cell), idx)

        group_ends = F.filter(
            transform(sorted_entries, mark_group_end), lambda idx: idx.isNotNull()
        )
        return let(group_ends, lambda ends: sum_groups(sorted_entries, ends))

    cells = let(sort_array(entries), aggregate_sorted)
    return F.filter(
        cells, lambda c: (c["count"] != 0) | (c.digests != 0) | (c.checks != 0)
    )


def _build_cell(*values: Column) -> Column:
    return struct(
        *(value.alias(name) for value, name in zip(values, _CELL_FIELDS, strict=True))
    )


def _checksum(digest: Column) -> Column:
    return shiftrightunsigned(xxhash64(digest), 32)


def _empty_digests() -> Column:
    return array().cast("array<bigint>")


def _long_literal(value: int) -> Column:
    return lit(value).cast("bigint")
