"""Score documents with a neural language model trained on the corpus itself.

Tokens are words split on ASCII whitespace, with A-Z lowercased, followed by one end token. The
vocabulary is unbounded, so words are mapped to classes called *units*. A word's probability is
P(unit | preceding units), from ``log_bilinear``, times P(word | unit):

- the end token and the most frequent words each have a dedicated unit;
- all other words, including unknown ones, are grouped into units by suffix, a strong signal of
  language and grammar. Each rare word's count is reduced by an absolute discount, and the
  discounted mass becomes the probability of an unknown word with that suffix.

Only a bounded set of frequent words is broadcast. Rare word counts are looked up with a join. The
only possible hot keys are overlong words and words repeated only in held-out texts, and adaptive
query execution handles that skew.
"""

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
)

from ledgerlift.llm.batches import (
    TokenizedTexts,
    as_list,
    map_slices,
    segment_sums,
    split_words,
    select_text,
)
from ledgerlift.llm.log_bilinear import LogBilinear
from ledgerlift.storage import stage

_END_TOKEN = ""
_NUM_SUFFIX_CLASSES = 307
_DISCOUNT = 0.75


@dataclass(frozen=True)
class ModelConfig:
    """Model size and distributed training settings.

    Attributes:
        context: the number of preceding tokens used for each prediction.
        dimensions: the embedding size.
        own_units: the number of words with a dedicated unit.
        common_words: the maximum number of words to collect and broadcast.
        longest_common_word: the maximum length in bytes; longer words are treated as rare.
        shard_tokens: the approximate number of training tokens per task.
        phases: the number of phases the single training epoch is split into. All shards in a phase
            start from the same weights, and their averaged results initialize the next phase.
        rate: the initial learning rate, which decays to 0 over each shard.
    """

    context: int = 2
    dimensions: int = 16
    own_units: int = 700
    common_words: int = 300_000
    longest_common_word: int = 64
    shard_tokens: int = 2_000_000
    phases: int = 2
    rate: float = 0.03


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    vocab, codes, offsets = split_words(pc.ascii_lower(texts))
    return TokenizedTexts(
        pa.concat_arrays([vocab, pa.array([_END_TOKEN], vocab.type)]),
        np.insert(codes, offsets[1:], len(vocab)),
        offsets + np.arange(len(offsets)),
    )


def hash_suffixes(words: pa.Array) -> np.ndarray:
    """Assign each word a suffix class by hashing its last two bytes."""
    _, offsets_buffer, data_buffer = words.cast(pa.string()).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[words.offset :][: len(words) + 1]
    padded = np.append(np.frombuffer(data_buffer, np.uint8), np.zeros(2, np.uint8))
    last, second_last = (
        padded[offsets[1:] - i] * (np.diff(offsets) >= i) for i in (1, 2)
    )
    return (second_last.astype(np.int32) * 29 + last) % _NUM_SUFFIX_CLASSES


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return ``ending`` (suffix class) and ``count`` per ``word``; the end token is empty."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        words, codes, _ = _tokenize(batch["text"])
        return {
            "word": words,
            "ending": hash_suffixes(words),
            "count": np.bincount(codes),
        }

    partial_counts = map_slices(
        select_text(docs), count_batch, "word string, ending int, count long"
    )
    return partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))


def _select_frequent_words(counts: DataFrame, config: ModelConfig) -> pa.Table:
    """Return the end token, then the top words by count, in whole buckets up to the word limit."""
    bucketed_df = counts.withColumns(
        {"band": floor(2 * log2("count")), "end": counts.word == _END_TOKEN}
    )
    n_words, min_bucket = 0, 1
    for bucket, bucket_size in sorted(
        bucketed_df.groupBy("band").agg(F.count("*")).collect()
    )[::-1]:
        n_words += bucket_size
        if n_words > config.common_words:
            min_bucket = max(min_bucket, bucket + 1)
    is_short = octet_length("word") <= config.longest_common_word
    frequent = bucketed_df.filter(
        col("end") | (is_short & (col("band") >= min_bucket))
    ).toArrow()
    return frequent.sort_by(
        [("end", "descending"), ("count", "descending"), ("word", "ascending")]
    )


@dataclass(frozen=True)
class _Lexicon:
    """Vocabulary statistics broadcast to tasks so that they can encode text without a join.

    Attributes:
        places: the rank of each frequent word by descending count. The first ``own_units`` ranks
            are also unit ids, and the suffix classes take the unit ids after them.
        counts: the count of each frequent word, plus a trailing 0 for all other words.
        unknown: the pseudo-count of an unknown word, per suffix class.
        unit_counts: the count of each unit, including unknown word pseudo-counts.
        tokens: the total number of training tokens.
        words: the number of distinct training tokens.
    """

    places: dict[str, int]
    own_units: int
    counts: np.ndarray
    unknown: np.ndarray
    unit_counts: np.ndarray
    tokens: int
    words: int

    @classmethod
    def of(cls, counts: DataFrame, config: ModelConfig) -> "_Lexicon":
        n_words, n_tokens = np.zeros((2, _NUM_SUFFIX_CLASSES), np.int64)
        for suffix, *totals in (
            counts.groupBy("ending").agg(F.count("*"), F.sum("count")).collect()
        ):
            n_words[suffix], n_tokens[suffix] = totals
        frequent = _select_frequent_words(counts, config)
        count = frequent["count"].to_numpy()
        suffix = frequent["ending"].to_numpy()
        n_dedicated = min(config.own_units + 1, len(frequent))
        suffix_counts = n_tokens - np.bincount(
            suffix[:n_dedicated], count[:n_dedicated], _NUM_SUFFIX_CLASSES
        )
        return cls(
            places={word: rank for rank, word in enumerate(as_list(frequent["word"]))},
            own_units=n_dedicated,
            counts=np.append(count, 0),
            unknown=_DISCOUNT
            * (n_words - np.bincount(suffix, minlength=_NUM_SUFFIX_CLASSES))
            + 1,
            unit_counts=np.append(count[:n_dedicated], suffix_counts + 1),
            tokens=int(n_tokens.sum()),
            words=int(n_words.sum()),
        )

    def encode(self, batch: pa.RecordBatch) -> dict:
        """Return each text's units, rare words and log sums, treating rare words as unknown."""
        vocab, codes, offsets = _tokenize(batch["text"])
        rank_iter = map(self.places.get, as_list(vocab), repeat(len(self.places)))
        rank = np.fromiter(rank_iter, np.int32, len(vocab))
        suffix = hash_suffixes(vocab)
        count = self.counts[rank]
        unit = np.where(rank < self.own_units, rank, self.own_units + suffix)
        prob_in_unit = (
            np.where(count, count, self.unknown[suffix]) / self.unit_counts[unit]
        )
        rare_idx = np.flatnonzero((count == 0)[codes])
        return {
            "units": pa.ListArray.from_arrays(offsets, unit[codes]),
            "rare": pa.ListArray.from_arrays(
                np.searchsorted(rare_idx, offsets), vocab.take(codes[rare_idx])
            ),
            "n_tokens": np.diff(offsets),
            "log_shares": segment_sums(np.log10(prob_in_unit)[codes], offsets),
            "log_counts": segment_sums(np.log10(count + 1)[codes], offsets),
        }


def _flatten_with_offsets(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    offsets = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(), offsets - offsets[0]


def _train_phase(
    shards: DataFrame, model: LogBilinear, learning_rate: float
) -> LogBilinear:
    """Train a copy of ``model`` per shard and average the parameters, weighted by token count."""

    def train_shard(shard: pa.Table) -> pa.Table:
        units, offsets = _flatten_with_offsets(
            shard.sort_by("lot")["units"].combine_chunks()
        )
        weights = model.trained(
            units, offsets, learning_rate, seed=shard["shard"][0].as_py()
        ).flat()
        n_tokens = np.full(len(weights), float(len(units)))
        return pa.table(
            {
                "index": np.arange(len(weights)),
                "sum": weights * n_tokens,
                "tokens": n_tokens,
            }
        )

    results = shards.groupBy("shard").applyInArrow(
        train_shard, "index long, sum double, tokens double"
    )
    means = results.groupBy("index").agg((F.sum("sum") / F.sum("tokens")).alias("mean"))
    mean_weights = means.toArrow().sort_by("index")["mean"].to_numpy()
    return model.with_flat(mean_weights) if len(mean_weights) else model


def score_documents(
    docs: DataFrame, held_out: Column | None = None, config: ModelConfig = ModelConfig()
) -> DataFrame:
    """Train on all documents that are not ``held_out``, then score every row.

    The output columns are ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score``, ``score`` and ``perplexity``. ``score`` is the
    text's log10 probability under the model, and ``base_score`` is an add-one smoothed unigram
    baseline. Unknown words in one suffix class count as a single outcome, so filters should also
    check ``n_known``.

    A null or empty text consists of only the end token. Rows where ``held_out`` is null are used
    for training. Duplicate rows are counted and scored separately. Without training text all
    tokens are unknown, and empty input produces no rows.
    """
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    text_df = select_text(
        docs, is_held_out.alias("held_out"), xxhash64("doc_id", "text").alias("lot")
    )
    counts = stage(count_tokens(text_df.filter("NOT held_out")))
    lexicon = _Lexicon.of(counts, config)
    lexicon_broadcast = docs.sparkSession.sparkContext.broadcast(lexicon)

    base_schema = "doc_id long, held_out boolean, n_tokens long, log_shares double, log_counts double"
    encoded_df = map_slices(
        text_df,
        lambda batch: lexicon_broadcast.value.encode(batch),
        f"{base_schema}, lot long, units array<int>, rare array<string>",
    )
    encoded_df = stage(encoded_df.withColumn("row", monotonically_increasing_id()))

    model = LogBilinear.untrained(
        lexicon.unit_counts, config.context, config.dimensions
    )
    n_shards = config.phases * (
        lexicon.tokens // (config.phases * config.shard_tokens) + 1
    )
    train_df = encoded_df.filter("NOT held_out")
    sharded_df = train_df.selectExpr("lot", "units", f"pmod(lot, {n_shards}) AS shard")
    for phase in range(config.phases):
        phase_df = sharded_df.filter(f"shard % {config.phases} = {phase}")
        model = _train_phase(phase_df, model, config.rate)

    def score_batch(batch: pa.RecordBatch) -> dict:
        units, offsets = _flatten_with_offsets(batch["units"])
        log_probs = model.log_probabilities(units, offsets)
        return {"log_units": segment_sums(log_probs, offsets) / np.log(10)}

    unit_scores = map_slices(
        encoded_df.drop("rare", "lot"),
        score_batch,
        f"row long, {base_schema}, log_units double",
        sized_by="units",
        size=1 << 19,
    )
    pseudo_count = expr(
        f"get(array({', '.join(f'{count}D' for count in lexicon.unknown)}), ending)"
    )
    rare_word_stats = (
        encoded_df.select("row", explode("rare").alias("word"))
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(
            count_if(col("count").isNull()).alias("unknown"),
            F.sum(log10(col("count") + 1)).alias("rare_counts"),
            F.sum(log10((col("count") - _DISCOUNT) / pseudo_count)).alias(
                "rare_shares"
            ),
        )
    )
    smoothed_total = lexicon.tokens + lexicon.words + 1
    return unit_scores.join(rare_word_stats.hint("merge"), "row", "left").selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_tokens - nvl(unknown, 0) AS n_known",
        f"{lexicon.tokens}L AS train_tokens",
        f"log_counts + nvl(rare_counts, 0) - n_tokens * log10({smoothed_total}L) AS base_score",
        "log_units + log_shares + nvl(rare_shares, 0) AS score",
        "power(10, -score / n_tokens) AS perplexity",
    )
