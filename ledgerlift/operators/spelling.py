"""Fuzzy-match misspelt ledger names to masters without an all-pairs comparison.

Each master name is split into four segments. Two edits affect at most two of them, so a name within
that edit distance matches the other two exactly. For each pair of segments, both sides are therefore
hashed into a *bucket* by the text outside that pair, and only names sharing a bucket are compared.

Common substrings, such as a legal form, produce oversized buckets. These are refined before
candidate pairs are generated: the two unhashed segments are split again, halving the unhashed text,
until the bucket is small or the text is too short to split. Refinement never drops a match.
"""

from itertools import combinations

from pyspark.sql import DataFrame

from ledgerlift.functions.cells import normalize_name
from ledgerlift.functions.sql import stack_rows
from ledgerlift.operators.frames import aggregate, with_columns, union_all
from ledgerlift.operators.masters import LEDGER_KEY
from ledgerlift.operators.skew import lookup
from ledgerlift.storage import stage

MAX_EDIT_DISTANCE = 2

# Stop refining a bucket once either of its sides has at most this many names.
SMALL_SIDE = 16

_NUM_SEGMENTS = 4
_BUCKET_KEY = ["company_id", "bucket"]
_NAME_KEY = ["company_id", "name"]


def _refine_buckets(names: DataFrame) -> DataFrame:
    """Assign each name to one sub-bucket per possible distribution of edits across segments.

    ``open_text`` is the part of the name not yet hashed into its bucket, and ``size`` is the length
    of that part in the bucket's master names.
    """
    segment_pairs = [(str(i), str(j)) for i, j in combinations(range(_NUM_SEGMENTS), 2)]
    length_deltas = (
        f"IF(is_master, array(0), sequence(-{MAX_EDIT_DISTANCE}, {MAX_EDIT_DISTANCE}))"
    )
    alignments = names.selectExpr(
        "*", f"explode({length_deltas}) AS grown_i"
    ).selectExpr(
        "*",
        "length(open_text) - size - grown_i AS grown_j",
        stack_rows("i, j", segment_pairs),
    )
    bounds = with_columns(
        alignments.filter(f"abs(grown_i) + abs(grown_j) <= {MAX_EDIT_DISTANCE}"),
        start_i=f"i * size div {_NUM_SEGMENTS}",
        end_i=f"(i + 1) * size div {_NUM_SEGMENTS} + grown_i",
        start_j=f"j * size div {_NUM_SEGMENTS} + grown_i",
        end_j=f"(j + 1) * size div {_NUM_SEGMENTS} + grown_i + grown_j",
    ).filter("start_i <= end_i AND start_j <= end_j")

    def slice_text(start: str, end: str) -> str:
        return f"substr(open_text, {start} + 1, {end} - {start})"

    exact_parts = (
        slice_text("0", "start_i"),
        slice_text("end_i", "start_j"),
        "substr(open_text, end_j + 1)",
    )
    return bounds.selectExpr(
        *_NAME_KEY,
        "is_master",
        f"xxhash64(bucket, size, i, j, {', '.join(exact_parts)}) AS bucket",
        f"concat({slice_text('start_i', 'end_i')}, {slice_text('start_j', 'end_j')}) AS open_text",
        "CAST(end_i - start_i + end_j - start_j - grown_i - grown_j AS int) AS size",
    )


def fuzzy_match_names(names: DataFrame) -> DataFrame:
    """Return each company's pairs of query name and master within ``MAX_EDIT_DISTANCE`` edits.

    ``names`` holds distinct rows of ``company_id``, ``name`` and ``is_master``. The result has
    the query ``name``, the ``master`` and their Levenshtein ``distance``.
    """
    candidate_lengths = f"sequence(greatest(length(name) - {MAX_EDIT_DISTANCE}, 0), length(name) + {MAX_EDIT_DISTANCE})"
    pending = names.selectExpr(
        "*",
        "0L AS bucket",
        "name AS open_text",
        f"explode(IF(is_master, array(length(name)), {candidate_lengths})) AS size",
    )
    final_buckets = []
    while True:
        bucketed = _refine_buckets(pending)
        bucket_counts = aggregate(
            bucketed,
            _BUCKET_KEY,
            fewer="least(count_if(is_master), count_if(NOT is_master))",
        )
        candidates = lookup(
            bucketed, bucket_counts.filter("fewer > 0"), _BUCKET_KEY, how="inner"
        ).distinct()
        staged = stage(
            with_columns(
                candidates,
                crowded=f"fewer > {SMALL_SIDE} AND size > {MAX_EDIT_DISTANCE}",
            )
        )
        final_buckets.append(staged.filter("NOT crowded"))
        pending = staged.filter("crowded").drop("fewer", "crowded")
        if pending.isEmpty():
            break

    bucket_members = union_all(final_buckets)
    masters = bucket_members.filter("is_master").selectExpr(
        *_BUCKET_KEY, "name AS master"
    )
    candidate_pairs = bucket_members.filter("NOT is_master").join(masters, _BUCKET_KEY)
    scored_pairs = candidate_pairs.selectExpr(
        *_NAME_KEY,
        "master",
        f"levenshtein(name, master, {MAX_EDIT_DISTANCE}) AS distance",
    )
    return scored_pairs.filter("distance >= 0").distinct()


def suggest_names(postings: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Suggest the company's closest matching master, if any, for each ledger without a master.

    Matching ignores ASCII case and repeated spaces. Ties resolve to the name that sorts first.
    """
    ledger_names = union_all(
        [
            postings.filter("ledger IS NOT NULL").selectExpr(
                *LEDGER_KEY, "false AS is_master"
            ),
            ledgers.selectExpr(*LEDGER_KEY, "true AS is_master"),
        ]
    )
    spellings = stage(
        with_columns(
            aggregate(ledger_names, LEDGER_KEY, is_master="bool_or(is_master)"),
            name=normalize_name("ledger"),
        )
    )
    masters = aggregate(
        spellings.filter("is_master"),
        _NAME_KEY,
        spelt="min(ledger)",
        spellings="count(*)",
    ).withColumnRenamed("name", "master")
    matches = fuzzy_match_names(spellings.select(*_NAME_KEY, "is_master").distinct())
    best_matches = aggregate(
        lookup(matches, masters, ["company_id", "master"]),
        _NAME_KEY,
        suggested_ledger="min(struct(distance, spelt)).spelt",
        distance="min(distance)",
        candidates="sum(spellings)",
    )
    return lookup(
        spellings.filter("NOT is_master"), best_matches, _NAME_KEY
    ).selectExpr(
        *LEDGER_KEY,
        "suggested_ledger",
        "distance",
        "coalesce(candidates, 0) AS close_candidates",
    )
