"""Encode texts as token ids, using a per-worker cache to avoid tokenizing repeated words."""

import json
import os
import re
import zlib
from array import array
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ledgerlift.llm.batches import as_list, sizes_to_offsets, split_words

CACHED_WORDS = 690_000

# Preprocessing used by vocabularies with end-of-word markers. The pattern never matches or depends
# on whitespace, and never groups a letter with the punctuation after it.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# The steps above map these letters independently and never split a word made up only of them.
_LATIN_WORD_PATTERN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


@dataclass(frozen=True)
class Vocabulary:
    """The path to a ``tokenizers`` file readable by every executor, and the end-of-text id."""

    path: str
    end_id: int

    @classmethod
    def named(
        cls, file_name: str, end_id: int, folder: str | None = None
    ) -> "Vocabulary":
        """Create a vocabulary from ``file_name`` in ``folder`` (default: ``$TOKENIZER_DIR``)."""
        return cls(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), end_id
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text without adding the tokenizer's special tokens, and append ``end_id``."""
        ids, offsets = _get_encoder(self.path).encode(texts)
        terminated_ids = np.insert(ids, offsets[1:], self.end_id)
        return pa.ListArray.from_arrays(
            offsets + np.arange(len(offsets)), terminated_ids
        )


def checksums(ids: pa.ListArray) -> list[int]:
    """Return the CRC-32 of each list, serialized as little-endian unsigned 32-bit integers."""
    flat = ids.values.to_numpy().astype("<i4", copy=False)
    return [
        zlib.crc32(flat[start:end]) for start, end in pairwise(ids.offsets.to_numpy())
    ]


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    """Return whether encoding word by word is known to match encoding the whole text."""
    config = json.loads(tokenizer.to_str())
    normalizer = config["normalizer"] or {}
    pre_tokenizer = config["pre_tokenizer"] or {}
    first, *rest = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        normalizer.get("normalizers") == _WORD_NORMALIZERS
        and all(
            re.fullmatch(r"<\|\w+\|>", token["content"])
            for token in config["added_tokens"]
        )
        and first.get("pattern") == {"Regex": _WORD_PATTERN}
        and (first["behavior"], first["invert"]) == ("Removed", True)
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in rest
        )
    )


def _build_normalization_table(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each Latin letter to its normalized, pre-tokenized form."""
    normalize = tokenizer.normalizer.normalize_str
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    letters = filter(_LATIN_WORD_PATTERN.match, map(chr, range(256)))
    return {ord(letter): split(normalize(letter))[0][0] for letter in letters}


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into two parts so that ``Word,`` and ``word`` share a cache entry.

    The second part is the punctuation after a final ASCII letter, if any. Token ids are unchanged.
    """
    stripped = pc.ascii_rtrim(words, ".,;:!?")
    prefixes = pc.if_else(
        pc.match_substring_regex(stripped, "[A-Za-z]$"), stripped, words
    )
    offsets = np.repeat(sizes_to_offsets(pc.binary_length(words).to_numpy()), 2)[:-1]
    offsets[1::2] += pc.binary_length(prefixes).to_numpy()
    *_, data_buffer = words.buffers()
    parts = pa.LargeStringArray.from_buffers(
        2 * len(words), pa.py_buffer(offsets), data_buffer
    )
    return pc.if_else(pc.ascii_is_alpha(parts), pc.ascii_lower(parts), parts)


class _CachingEncoder:
    """An encoder with a bounded word cache. Unsupported tokenizers encode whole texts uncached."""

    def __init__(self, path: str) -> None:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _encodes_words_independently(self._tokenizer)
        self._letters = (
            _build_normalization_table(self._tokenizer) if self._by_word else {}
        )
        self._model = self._tokenizer.model
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and each text's offset into it."""
        if not self._by_word:
            encoded = _to_list_array([self._ids(text) for text in as_list(texts)])
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()
        words = split_words(texts)
        parts = _split_trailing_punctuation(words.distinct).dictionary_encode()
        ids_by_part = _to_list_array(self._look_up(as_list(parts.dictionary))).take(
            parts.indices
        )
        ids_by_word = pa.ListArray.from_arrays(
            ids_by_part.offsets.to_numpy()[::2], ids_by_part.values
        )
        ids = ids_by_word.take(words.codes)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets]

    def _ids(self, text: str) -> bytes:
        """Encode ``text`` as packed token ids.

        Preprocessing a word costs three times as much as running the model, so a translation table
        replaces it where possible.
        """
        if self._by_word and _LATIN_WORD_PATTERN.fullmatch(text):
            ids = [
                token.id
                for token in self._model.tokenize(text.translate(self._letters))
            ]
        else:
            ids = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        return array("i", ids).tobytes()

    def _look_up(self, words: list[str]) -> list[bytes]:
        packed_ids = list(map(self._known.get, words))
        for index in [index for index, ids in enumerate(packed_ids) if ids is None]:
            packed_ids[index] = ids = self._ids(words[index])
            if len(ids) <= 64:
                self._known[words[index]] = ids
            # Frequent words tend to be cached early, so evict the newest entries first.
            if len(self._known) > CACHED_WORDS:
                while len(self._known) > 0.8 * CACHED_WORDS:
                    self._known.popitem()
        return packed_ids


def _to_list_array(packed_ids: list[bytes]) -> pa.ListArray:
    sizes = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // 4
    return pa.ListArray.from_arrays(
        sizes_to_offsets(sizes), np.frombuffer(b"".join(packed_ids), np.int32)
    )


@lru_cache(maxsize=1)
def _get_encoder(path: str) -> _CachingEncoder:
    return _CachingEncoder(path)
