"""Fingerprint a text's paragraphs with an invertible Bloom lookup table (IBLT) in pure Spark SQL.

Each paragraph digest is inserted into three cells. Subtracting the tables of two versions cancels
all shared paragraphs. The remaining digests are decoded by peeling: a pure cell (one holding a
single digest) is read, and that digest is removed from its other cells, which may become pure in
turn. If peeling stalls, the comparison is retried with larger tables. See Goodrich and
Mitzenmacher, "Invertible Bloom Lookup Tables" (2011).

A table is stored as a sorted array of its non-zero cells. Building, subtracting and peeling all
reduce to summing cells by index, which costs one sort within the row. No shuffle is needed, and
every row, including duplicates, is processed independently.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

DEFAULT_WIDTH = 48
_NUM_SUBTABLES = 3
_GROWTH_FACTOR = 4
_MAX_ATTEMPTS = 20
_PEELING_PASSES = 20


def _let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _split_paragraphs(text_col: str) -> str:
    lines = rf"split(coalesce(CAST({text_col} AS string), ''), '\n')"
    return rf"array_remove(transform({lines}, line -> btrim(line, ' \t\r')), '')"


def _digest_cells(digest: str, count: str, width: str) -> str:
    """Return SQL for the three cells a digest hashes to, one per subtable."""
    cells = (
        f"named_struct('index', pmod(xxhash64({digest}, {subtable}), {width}) + {subtable} * {width}, "
        f"'count', {count}, 'digest', {digest}, 'check', hash({digest}))"
        for subtable in range(_NUM_SUBTABLES)
    )
    return f"array({', '.join(cells)})"


def _sum_cells(cells: str) -> str:
    """Return SQL that sums ``cells`` by index into a table, dropping zero cells."""
    run_bounds = """filter(sequence(0, size(sorted)), i ->
        i = 0 OR i = size(sorted) OR sorted[i - 1].index <> sorted[i].index)"""
    sums = """transform(slice(ends, 2, size(ends)), (stop, run) -> IF(
        stop - ends[run] = 1,
        sorted[stop - 1],
        aggregate(slice(sorted, ends[run] + 1, stop - ends[run] - 1), sorted[stop - 1], (a, b) ->
            named_struct('index', a.index, 'count', a.count + b.count,
                         'digest', a.digest ^ b.digest, 'check', a.check ^ b.check))))"""
    nonzero_cells = (
        f"filter({sums}, c -> c.count <> 0 OR c.digest <> 0 OR c.check <> 0)"
    )
    return _let(
        "sorted", f"sort_array({cells})", _let("ends", run_bounds, nonzero_cells)
    )


def _digests_to_cells(digests: str, count: int, width: str) -> str:
    return (
        f"flatten(transform({digests}, d -> {_digest_cells('d', str(count), width)}))"
    )


def _subtract(table: str, other: str) -> str:
    negated = """named_struct('index', c.index, 'count', -c.count,
        'digest', c.digest, 'check', c.check)"""
    return _sum_cells(f"concat({table}, transform({other}, c -> {negated}))")


def _peel(table: str, width: str) -> str:
    """Return SQL that decodes a table diff into ``removed`` and ``added``; null on failure."""
    pure_digests = """array_distinct(transform(
        filter(state.cells, c -> c.count = {} AND c.check = hash(c.digest)), c -> c.digest))"""
    updated_cells = f"concat(state.cells, {_digests_to_cells('gone', -1, width)}, {_digests_to_cells('come', 1, width)})"
    next_state = f"""named_struct('cells', {_sum_cells(updated_cells)}, 'removed', concat(state.removed, gone),
        'added', concat(state.added, come), 'stuck', size(gone) + size(come) = 0)"""
    step = _let(
        "gone",
        pure_digests.format(1),
        _let("come", pure_digests.format(-1), next_state),
    )
    empty_array = "CAST(array() AS array<bigint>)"
    initial_state = f"""named_struct('cells', {table},
        'removed', {empty_array}, 'added', {empty_array}, 'stuck', false)"""
    return f"""aggregate(sequence(1, {_PEELING_PASSES}), {initial_state},
        (state, pass) -> IF(state.stuck OR size(state.cells) = 0, state, {step}),
        state -> IF(size(state.cells) = 0,
                    named_struct('removed', state.removed, 'added', state.added), NULL))"""


def build_sketch(text_col: str, width: int = DEFAULT_WIDTH) -> Column:
    """Build a sketch of ``text_col``: an IBLT of ``3 * width`` cells plus the paragraph digests.

    A paragraph is a line with surrounding whitespace trimmed. Empty paragraphs, duplicates and
    order are ignored, and null text has no paragraphs. The digests are kept so that the table can
    be rebuilt at a larger width.
    """
    digests = f"array_distinct(transform({_split_paragraphs(text_col)}, line -> xxhash64(line)))"
    table = _sum_cells(_digests_to_cells("digests", 1, f"{width}L"))
    sketch = f"named_struct('width', {width}L, 'cells', {table}, 'digests', digests)"
    return expr(_let("digests", digests, sketch))


def fingerprint(sketch_col: str) -> Column:
    """Serialize a sketch's table to a bounded-length string; equal texts give equal strings."""
    cell = "concat_ws(':', c.index, c.count, hex(c.digest), c.check)"
    cells = f"array_join(transform({sketch_col}.cells, c -> {cell}), ',')"
    return expr(f"concat({sketch_col}.width, '|', {cells})")


def fingerprint_difference(old_col: str, new_col: str) -> Column:
    """Return the ``removed`` and ``added`` digests using only two stored fingerprints.

    The result is null if either fingerprint is null, the widths differ, or too many paragraphs
    changed (about ``2 * width``). In that case, use ``difference`` on freshly built sketches.
    """

    def parse_table(serialized: str) -> str:
        cell = """named_struct('index', bigint(f[0]), 'count', int(f[1]),
            'digest', bigint(conv(f[2], 16, -10)), 'check', int(f[3]))"""
        cell_strings = (
            f"array_remove(split(substring_index({serialized}, '|', -1), ','), '')"
        )
        return f"transform(transform({cell_strings}, w -> split(w, ':')), f -> {cell})"

    old_width, new_width = (
        f"bigint(substring_index(stored[{i}], '|', 1))" for i in (0, 1)
    )
    decoded = _peel(
        _subtract(parse_table("stored[0]"), parse_table("stored[1]")), "width"
    )
    result = _let("width", old_width, f"IF(width = {new_width}, {decoded}, NULL)")
    return expr(_let("stored", f"array({old_col}, {new_col})", result))


def difference(old_col: str, new_col: str) -> Column:
    """Compare two sketch columns.

    The result contains the ``removed`` and ``added`` paragraph digests, ``likeness`` (Jaccard
    similarity; 1 if neither text has paragraphs) and the ``width`` at which peeling succeeded.
    Widths too small for the difference in paragraph counts are skipped.
    """
    rebuilt_table = _sum_cells(
        f"concat({_digests_to_cells('pair.old.digests', 1, 'width')}, "
        f"{_digests_to_cells('pair.new.digests', -1, 'width')})"
    )
    table = f"""IF(width = pair.old.width AND width = pair.new.width,
        {_subtract("pair.old.cells", "pair.new.cells")}, {rebuilt_table})"""
    jaccard = """coalesce(try_divide(size(pair.old.digests) - size(found.removed),
        size(pair.old.digests) + size(found.added)), 1D)"""
    result = f"""IF(found IS NULL, NULL, named_struct('removed', sort_array(found.removed),
        'added', sort_array(found.added), 'likeness', {jaccard}, 'width', width))"""
    attempt = f"""IF(abs(size(pair.old.digests) - size(pair.new.digests)) > {_NUM_SUBTABLES} * width,
        NULL, {_let("found", _peel(table, "width"), result)})"""
    width = f"pair.old.width * bigint(power({_GROWTH_FACTOR}, attempt))"
    schema = "struct<removed: array<bigint>, added: array<bigint>, likeness: double, width: bigint>"
    attempts = f"""aggregate(sequence(0, {_MAX_ATTEMPTS - 1}), CAST(NULL AS {schema}),
        (answer, attempt) -> coalesce(answer, {_let("width", width, attempt)}))"""
    return expr(
        _let("pair", f"named_struct('old', {old_col}, 'new', {new_col})", attempts)
    )


def find_paragraphs_by_digest(text_col: str, digests_col: str) -> Column:
    """Return the distinct paragraphs of ``text_col`` whose digests are in ``digests_col``."""
    matches = f"filter({_split_paragraphs('given.text')}, p -> array_contains(given.digests, xxhash64(p)))"
    inputs = f"named_struct('text', {text_col}, 'digests', {digests_col})"
    return expr(_let("given", inputs, f"array_distinct({matches})"))
