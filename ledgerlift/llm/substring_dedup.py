"""Deduplicate passages across a corpus using content-defined chunking with a gear rolling hash.

A chunk boundary is placed wherever the gear hash of the last 16 characters is the minimum of some
window of ``max_chunk`` positions. Boundaries therefore depend only on local content: an insertion
affects only nearby boundaries, and copies of a passage are chunked the same way at any offset.

Each chunk's digest also covers the following chunks until it spans ``min_length`` characters, so
short common phrases never count as duplicates. Every duplicate passage of at least
``Chunker.certain_length`` characters (240 by default, about 40 words) is detected.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr
from xxhash import xxh3_64_intdigest

from ledgerlift.llm.batches import as_list, code_points, map_slices, select_text
from ledgerlift.llm.spans import SPANS_SCHEMA, Span, merge_spans, replace_spans

_HASH_BITS = 16
_GEAR_TABLE = np.array(
    [xxh3_64_intdigest(bytes([byte])) >> 48 for byte in range(256)], np.uint16
)
_WHITESPACE_PATTERN = re.compile(r"\s")
_MAX_WORD_LENGTH = 32


def gear_hashes(text: str) -> np.ndarray:
    """Compute ``h = 2 * h + gear[character]`` at each character, in four vectorized passes."""
    codepoints = code_points(text)
    hashes = _GEAR_TABLE.take((codepoints ^ (codepoints >> 8)).astype(np.uint8))
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def _sliding_reduce(
    reducer: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the rolling minimum or maximum over windows of ``window_size`` values."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = reducer(values[:-step], values[step:])
        covered += step
    return values


@dataclass(frozen=True)
class Chunker:
    """Splits text into chunks of at most ``max_chunk`` characters, about half that on average."""

    max_chunk: int = 64
    min_length: int = 96

    @property
    def certain_length(self) -> int:
        """The minimum length at which two copies of a passage are guaranteed to share a digest."""
        return _HASH_BITS + 2 * self.max_chunk + self.min_length

    def cuts(self, text: str) -> np.ndarray:
        """Return the chunk boundaries: each chunk's start offset, then the end of the text."""
        is_boundary = np.zeros(len(text) + 1, bool)
        if len(text) >= self.max_chunk:
            hashes = gear_hashes(text)
            padding = np.zeros(self.max_chunk - 1, np.uint16)
            minima = np.concatenate(
                [padding, _sliding_reduce(np.minimum, hashes, self.max_chunk), padding]
            )
            is_boundary[1:] = hashes == _sliding_reduce(
                np.maximum, minima, self.max_chunk
            )
        is_boundary[0] = is_boundary[-1] = True
        return np.flatnonzero(is_boundary)

    def chunks(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the 64-bit digests of a text and the start and end offsets that each covers."""
        boundaries = self.cuts(text)
        starts = boundaries[boundaries <= len(text) - self.min_length]
        ends = boundaries[np.searchsorted(boundaries, starts + self.min_length)]
        spans = zip(starts.tolist(), ends.tolist())
        digests = [xxh3_64_intdigest(text[start:end].encode()) for start, end in spans]
        return np.array(digests, np.uint64).view(np.int64), starts, ends

    def repeats(self, text: str, seen_digests: np.ndarray | None) -> list[Span]:
        """Return the spans whose digest occurs in ``seen_digests`` or earlier in this text."""
        digests, starts, ends = self.chunks(text)
        _, first_indices, inverse = np.unique(
            digests, return_index=True, return_inverse=True
        )
        is_duplicate = ends[first_indices[inverse]] <= starts
        if seen_digests is not None:
            is_duplicate |= np.isin(digests, seen_digests)
        spans = merge_spans(
            zip(starts[is_duplicate].tolist(), ends[is_duplicate].tolist())
        )
        return [_snap_to_word_boundaries(text, start, end) for start, end in spans]


def _snap_to_word_boundaries(text: str, start: int, end: int) -> Span:
    """Shrink a span so that removing it keeps words intact and leaves one space."""
    max_shift = min(_MAX_WORD_LENGTH, (end - start) // 3)
    if start > 0 and (
        space := _WHITESPACE_PATTERN.search(text, start, start + max_shift)
    ):
        start = space.start()
    if end < len(text) and (
        space := _WHITESPACE_PATTERN.search(text[end - max_shift : end + 1][::-1])
    ):
        end -= space.start()
    return start, end


def deduplicate_passages(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Keep the first occurrence of each duplicate passage, ordered by ``doc_id``, then position.

    Returns one row per input row: ``doc_id``, the deduplicated ``text``, ``removed_chars`` and
    ``removed_spans`` (offsets into the original text).

    Null texts and texts shorter than ``min_length`` are unchanged. Rows with the same id are not
    deduplicated against each other, and a row with a null id is deduplicated only against itself.
    Empty input returns no rows. Among n digests, the collision probability for a given digest is
    n / 2**64.
    """

    def compute_digests(batch: pa.RecordBatch) -> dict:
        doc_digests = [
            np.unique(chunker.chunks(text)[0]) for text in as_list(batch["text"])
        ]
        row_indices = np.repeat(
            np.arange(len(doc_digests)), [len(digests) for digests in doc_digests]
        )
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "digest": np.concatenate(doc_digests),
        }

    def remove_duplicate_spans(batch: pa.RecordBatch) -> dict:
        originals = as_list(batch["text"])
        spans = list(map(chunker.repeats, originals, as_list(batch["seen"])))
        deduped = [
            replace_spans(t, ((*span, "") for span in s))
            for t, s in zip(originals, spans)
        ]
        return {
            "text": pa.array(
                deduped, mask=batch["absent"].to_numpy(zero_copy_only=False)
            ),
            "removed_chars": [
                len(before) - len(after) for before, after in zip(originals, deduped)
            ],
            "removed_spans": spans,
        }

    chunks = map_slices(
        select_text(docs).filter("doc_id IS NOT NULL"),
        compute_digests,
        "doc_id long, digest long",
    )
    # Partial aggregation limits skew from digests shared by many documents. A bitmask of each
    # digest's salts then spreads its rows over up to 64 tasks, which AQE can split further.
    salted = chunks.selectExpr("*", "int(pmod(xxhash64(doc_id), 64)) AS salt")
    first_occurrences = (
        salted.groupBy("digest")
        .agg(
            F.min("doc_id").alias("owner"),
            F.max("doc_id").alias("last"),
            expr("bit_or(shiftleft(1L, salt))").alias("salts"),
        )
        .filter("owner < last")
        .selectExpr("digest", "owner", "salts", "explode(sequence(0, 63)) AS salt")
        .filter("bit_get(salts, salt) = 1")
    )
    duplicate_digests = (
        salted.join(first_occurrences.hint("merge"), ["digest", "salt"])
        .filter("doc_id > owner")
        .groupBy("doc_id")
        .agg(collect_set("digest").alias("seen"))
    )
    texts = select_text(docs, col("text").isNull().alias("absent"))
    return map_slices(
        texts.join(duplicate_digests.hint("merge"), "doc_id", "left"),
        remove_duplicate_spans,
        f"doc_id long, text string, removed_chars long, removed_spans {SPANS_SCHEMA}",
    )
