"""Detect benchmark contamination by scanning each document once with an Aho-Corasick automaton.

Texts are tokenized into words: runs of digits, letters and non-ASCII characters, with A-Z
lowercased. An *n-gram* is ``ngram_size`` consecutive words of a benchmark item, or the whole item
if it is shorter. A document word is a hit if it is part of a matching n-gram.

An automaton of all 13-grams would store every word thirteen times. However, each 13-gram contains
one of the item's non-overlapping 7-word blocks, so the automaton stores only those *anchors*.
Comparing the six words on either side of an anchor match then finds exactly the matching n-grams.
"""

import re
from collections.abc import Iterable
from itertools import takewhile
from typing import Any

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit, sha2, struct

from ledgerlift.llm.batches import as_list, map_text_column, sanitized_text
from ledgerlift.llm.spans import SPANS_SCHEMA, Span, merge_spans
from ledgerlift.operators.frames import union_all
from ledgerlift.operators.skew import running_totals
from ledgerlift.storage import stage

NGRAM_SIZE = 13
HIT_THRESHOLD_PERCENT = 5
MAX_AUTOMATON_BYTES = 4 << 20

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else 0x20 for byte in range(256)
).lower()


def _tokenize(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()


def _join_words(words: list[bytes]) -> str:
    """Join and pad words with single spaces, decoding each byte as one character."""
    return (b" %b " % b" ".join(words)).decode("latin-1")


def _common_prefix_length(doc_words: Iterable[bytes], item_context: bytes) -> int:
    return sum(takewhile(bool, map(bytes.__eq__, doc_words, item_context.split())))


class BenchmarkScanner:
    """Aho-Corasick matcher for benchmark items given as (id, text) pairs."""

    def __init__(
        self, items: Iterable[tuple[str | None, str]], ngram_size: int
    ) -> None:
        stride = (ngram_size + 1) // 2
        self._reach = ngram_size - stride
        anchors: dict[str, dict[tuple, set]] = {}
        for item_id, text in items:
            words = _tokenize(text)
            anchor_size = stride if len(words) >= ngram_size else len(words)
            for start in (
                range(0, len(words) - anchor_size + 1, stride) if words else ()
            ):
                before = words[max(start - self._reach, 0) : start][::-1]
                after = words[start + anchor_size : start + anchor_size + self._reach]
                context = (
                    anchor_size,
                    min(ngram_size, len(words)),
                    b" ".join(before),
                    b" ".join(after),
                )
                contexts = anchors.setdefault(
                    _join_words(words[start : start + anchor_size]), {}
                )
                contexts.setdefault(context, set()).add(item_id)
        self._settings = [tuple(contexts.items()) for contexts in anchors.values()]
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for anchor_id, anchor in enumerate(anchors):
            self._automaton.add_word(anchor, anchor_id)
        self._automaton.make_automaton()

    def scan(self, text: str) -> tuple[int, list[Span], set[str | None]]:
        """Return the word count, matched word spans and matched item ids for ``text``."""
        words = _tokenize(text)
        normalized = _join_words(words)
        hits: set[Span] = set()
        matched_ids: set[str | None] = set()
        end = prev_offset = 0
        for end_offset, anchor_id in (
            self._automaton.iter(normalized) if self._settings else ()
        ):
            end += normalized.count(" ", prev_offset, end_offset)
            prev_offset = end_offset
            for (anchor_size, min_length, before, after), item_ids in self._settings[
                anchor_id
            ]:
                start = end - anchor_size
                low = start - _common_prefix_length(
                    words[max(start - self._reach, 0) : start][::-1], before
                )
                high = end + _common_prefix_length(
                    words[end : end + self._reach], after
                )
                if high - low >= min_length:
                    hits.add((low, high))
                    matched_ids |= item_ids
        return len(words), merge_spans(hits), matched_ids


def _build_findings(
    text: str, n_words: int, hits: list[Span], item_ids: set[str | None]
) -> dict[str, Any]:
    """Build the findings for one text, mapping word spans back to character offsets."""
    char_spans = [word.span() for word in _WORD_PATTERN.finditer(text)] if hits else []
    return {
        "n_words": n_words,
        "hits": [
            (low, high, char_spans[low][0], char_spans[high - 1][1])
            for low, high in hits
        ],
        "item_ids": sorted(item_ids - {None}),
    }


def _broadcast_scanners(
    benchmark: DataFrame, ngram_size: int, automaton_bytes: int
) -> list[Broadcast]:
    """Broadcast one scanner, or one per shard if the benchmark exceeds ``automaton_bytes``."""
    items = benchmark.select(
        col("item_id").cast("string"), sanitized_text().alias("text")
    )
    size_expr = "octet_length(text) + coalesce(octet_length(item_id), 0) + 1"
    total_bytes = items.selectExpr(f"coalesce(sum({size_expr}), 0)").head()[0]
    shards = [items]
    if total_bytes > automaton_bytes:
        keyed_df = items.withColumn("whole", lit(0))
        cumulative_df = running_totals(
            keyed_df, ["whole"], ["item_id", "text"], bytes=size_expr
        )
        sharded_df = stage(
            cumulative_df.selectExpr("*", f"(bytes - 1) div {automaton_bytes} AS part")
        )
        shard_ids = range(-(-total_bytes // automaton_bytes))
        shards = [
            sharded_df.filter(f"part = {shard_id}").select(items.columns)
            for shard_id in shard_ids
        ]
    sc = benchmark.sparkSession.sparkContext
    return [
        sc.broadcast(BenchmarkScanner(shard.collect(), ngram_size)) for shard in shards
    ]


def _with_findings(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int, automaton_bytes: int
) -> DataFrame:
    """Return each row of ``docs`` as a ``doc`` struct, along with its findings columns."""
    if ngram_size < 1:
        raise ValueError("window must be positive")

    def scan(scanner: Broadcast) -> Column:
        def scan_batch(texts: pa.Array) -> list[dict]:
            return [
                _build_findings(text, *scanner.value.scan(text))
                for text in as_list(texts)
            ]

        hits_type = "array<struct<low: int, high: int, start: int, end: int>>"
        return_type = (
            f"struct<n_words: long, hits: {hits_type}, item_ids: array<string>>"
        )
        return map_text_column(docs.sparkSession, scan_batch, return_type).alias(
            "found"
        )

    first_scanner, *extra_scanners = _broadcast_scanners(
        benchmark, ngram_size, automaton_bytes
    )
    # doc_id avoids skew from heavily duplicated texts; the digest distinguishes rows sharing an id.
    join_key = struct("doc_id", sha2(sanitized_text(), 256).alias("digest")).alias(
        "key"
    )
    findings = docs.select(
        struct("*").alias("doc"), join_key, scan(first_scanner)
    ).select("*", "found.*")
    if not extra_scanners:
        return findings

    # Run each additional automaton in a separate pass so that no worker holds two at once.
    passes = [
        stage(docs.select(join_key, scan(s)).filter("size(found.hits) > 0"))
        for s in extra_scanners
    ]
    extra_findings = (
        union_all(passes).groupBy("key").agg(collect_set("found").alias("more"))
    )
    joined_df = findings.join(extra_findings.hint("merge"), "key", "left")
    all_findings = joined_df.selectExpr(
        "doc", "n_words", "array_append(nvl(more, array()), found) AS parts"
    )
    merge_hits_expr = """aggregate(sort_array(flatten(parts.hits)), slice(parts[0].hits, 1, 0), (done, h) ->
        CASE WHEN size(done) = 0 OR h.low > element_at(done, -1).high THEN array_append(done, h)
             WHEN h.high <= element_at(done, -1).high THEN done
             ELSE array_append(slice(done, 1, size(done) - 1), named_struct(
                 'low', element_at(done, -1).low, 'high', h.high,
                 'start', element_at(done, -1).start, 'end', h.end)) END)"""
    return all_findings.selectExpr(
        "doc",
        "n_words",
        f"{merge_hits_expr} AS hits",
        "sort_array(array_distinct(flatten(parts.item_ids))) AS item_ids",
    )


def _flag_contaminated(findings: DataFrame, threshold_percent: int) -> DataFrame:
    hit_counts = findings.selectExpr(
        "*", "aggregate(hits, 0L, (n, h) -> n + h.high - h.low) AS n_hit"
    )
    return hit_counts.selectExpr(
        "*",
        f"n_hit > 0 AND 100 * n_hit >= {threshold_percent} * n_words AS contaminated",
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    threshold_percent: int = HIT_THRESHOLD_PERCENT,
    automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Report the overlap with ``benchmark`` for each row of ``docs``.

    The output columns are ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` (sorted strings),
    ``spans`` (hits as character offsets into the original text) and ``contaminated``.

    Args:
        docs: the documents to scan. A null text has no words; null ids and duplicate rows are
            reported like any other row.
        benchmark: rows of ``item_id`` and ``text``. A question and its answer may be two rows with
            the same id. Items without words never match. Items with a null id produce hits but
            are omitted from ``item_ids``.
        ngram_size: the number of consecutive words that must match.
        threshold_percent: the minimum percentage of hit words that makes a document contaminated.
        automaton_bytes: the maximum bytes of benchmark text collected and broadcast per automaton,
            which uses about sixty times as much memory. A larger benchmark is sharded, which gives
            the same result but costs one pass over the documents per shard.
    """
    findings = _with_findings(
        docs.select("doc_id", "text"), benchmark, ngram_size, automaton_bytes
    )
    return _flag_contaminated(findings, threshold_percent).selectExpr(
        "bigint(doc.doc_id) AS doc_id",
        "n_words",
        "n_hit",
        "item_ids",
        f"CAST(transform(hits, h -> (h.start, h.end)) AS {SPANS_SCHEMA}) AS spans",
        "contaminated",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    threshold_percent: int = HIT_THRESHOLD_PERCENT,
    automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` flags, leaving the rest unchanged."""
    findings = _with_findings(docs, benchmark, ngram_size, automaton_bytes)
    return (
        _flag_contaminated(findings, threshold_percent)
        .filter("NOT contaminated")
        .select("doc.*")
    )
