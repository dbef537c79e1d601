"""A character-level BiLSTM-CRF sequence tagger, implemented in NumPy.

Characters are labelled with BIO tags: 0 outside any span, otherwise the beginning or inside tag of
an entity type. See Lample et al., "Neural Architectures for Named Entity Recognition" (2016).

Arrays have shape (position, direction, feature, window), so one NumPy call advances a batch of
windows by one character in both directions.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ledgerlift.llm.adam import Adam, Weights
from ledgerlift.llm.batches import code_points, sizes_to_offsets

Finding = tuple[str, int, int]

# The vocabulary is ASCII with all digits mapped to "0", one symbol for all non-ASCII characters,
# and one for padding between texts.
_PAD_SYMBOL = 129
_SYMBOL_TABLE = np.arange(_PAD_SYMBOL, dtype=np.uint8)
_SYMBOL_TABLE[ord("0") : ord("9") + 1] = ord("0")

MARGIN = 32
STRIDE = 448
_WINDOW_BATCH_SIZE = 512
_CROP_LENGTH = 80


def _encode_symbols(text: str) -> np.ndarray:
    return _SYMBOL_TABLE.take(code_points(text), mode="clip")


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    max_values = values.max(axis=axis, keepdims=True)
    return max_values + np.log(
        np.exp(values - max_values).sum(axis=axis, keepdims=True)
    )


@dataclass
class Tagger:
    """A BiLSTM-CRF model, defined by its entity types (``kinds``) and weights."""

    kinds: tuple[str, ...]
    weights: Weights

    @classmethod
    def untrained(
        cls, kinds: Sequence[str], hidden: int, embedding_dim: int = 8
    ) -> "Tagger":
        """Initialize a model with ``hidden`` units per direction that predicts no spans yet."""
        rng = np.random.default_rng(0)
        num_tags = 1 + 2 * len(kinds)
        weights = {
            "embedding": rng.normal(0, 0.5, (embedding_dim, _PAD_SYMBOL + 1)),
            "gates": rng.normal(0, 0.25, (2, 4 * hidden, hidden + embedding_dim + 1)),
            "emission": rng.normal(0, 0.1, (2, num_tags, hidden)),
            "bias": 4.0 * (np.arange(num_tags) == 0)[:, None],
            "transition": np.zeros((num_tags, num_tags)),
        }
        weights["gates"][:, hidden : 2 * hidden, -1] = 1
        return cls(
            tuple(kinds), {name: w.astype(np.float32) for name, w in weights.items()}
        )

    def _steps(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the inputs, gates, cell states and outputs of both LSTMs at each time step."""
        embedding = self.weights["embedding"]
        gate_weights = self.weights["gates"]
        hidden = gate_weights.shape[1] // 4
        output = cell = np.zeros((2, hidden, symbols.shape[1]), gate_weights.dtype)
        embedded = np.ones(
            (len(symbols), len(embedding) + 1, symbols.shape[1]), gate_weights.dtype
        )
        for row, vectors in zip(symbols, embedded):
            embedding.take(row, axis=1, out=vectors[:-1], mode="clip")
        for forward, backward in zip(embedded, embedded[::-1]):
            inputs = np.empty(
                (2, gate_weights.shape[2], symbols.shape[1]), gate_weights.dtype
            )
            inputs[:, :hidden], inputs[0, hidden:], inputs[1, hidden:] = (
                output,
                forward,
                backward,
            )
            gates = gate_weights @ inputs
            np.tanh(gates, out=gates)
            # The input, forget and output gates use a sigmoid, computed as a rescaled tanh.
            gates[:, : 3 * hidden] *= 0.5
            gates[:, : 3 * hidden] += 0.5
            cell = gates[:, hidden : 2 * hidden] * cell
            cell += gates[:, :hidden] * gates[:, 3 * hidden :]
            output = np.tanh(cell)
            output *= gates[:, 2 * hidden : 3 * hidden]
            yield inputs, gates, cell, output

    def _emissions(
        self, outputs: Iterator[np.ndarray], shape: tuple[int, int]
    ) -> np.ndarray:
        bias = self.weights["bias"]
        scores = np.empty((shape[0], len(bias), shape[1]), bias.dtype)
        scores[:] = bias
        for step, output in enumerate(outputs):
            forward, backward = self.weights["emission"] @ output
            scores[step] += forward
            scores[-1 - step] += backward
        return scores

    def gradients(self, symbols: np.ndarray, tags: np.ndarray) -> tuple[float, Weights]:
        """Return the mean CRF negative log-likelihood of ``tags`` per window, and its gradients."""
        inputs, gates, cells, outputs = map(np.stack, zip(*self._steps(symbols)))
        scores = self._emissions(iter(outputs), symbols.shape)
        loss, d_scores, d_transition = _crf_gradients(
            scores, self.weights["transition"], tags
        )

        gate_weights = self.weights["gates"]
        hidden = cells.shape[2]
        d_emissions = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_outputs = self.weights["emission"].transpose(0, 2, 1) @ d_emissions
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        tanh_cells = np.tanh(cells)
        prev_cells = np.concatenate([np.zeros_like(cells[:1]), cells[:-1]])
        output_cell_grads = output_gate * (1 - tanh_cells**2)
        activation_grads = 2 * gates * (1 - gates)
        activation_grads[:, :, 3 * hidden :] = 1 - candidate**2
        d_gates = activation_grads * np.concatenate(
            [candidate, prev_cells, tanh_cells, input_gate], axis=2
        )
        d_inputs = np.empty_like(inputs)
        d_cell = 0
        d_recurrent = 0
        for step in reversed(range(len(symbols))):
            d_output = d_outputs[step] + d_recurrent
            d_cell = d_cell + d_output * output_cell_grads[step]
            d_gates[step] *= np.concatenate([d_cell, d_cell, d_output, d_cell], axis=1)
            d_inputs[step] = gate_weights.transpose(0, 2, 1) @ d_gates[step]
            d_recurrent = d_inputs[step, :, :hidden]
            d_cell = d_cell * forget_gate[step]

        d_embedded = (
            d_inputs[:, 0, hidden:-1] + d_inputs[::-1, 1, hidden:-1]
        ).transpose(1, 0, 2)
        d_embedding = [
            np.bincount(symbols.ravel(), row.ravel(), _PAD_SYMBOL + 1)
            for row in d_embedded
        ]
        return loss, {
            "embedding": np.stack(d_embedding),
            "gates": (d_gates @ inputs.transpose(0, 1, 3, 2)).sum(axis=0),
            "emission": (d_emissions @ outputs.transpose(0, 1, 3, 2)).sum(axis=0),
            "bias": d_scores.sum(axis=(0, 2))[:, None],
            "transition": d_transition,
        }

    def fit(
        self, examples: Sequence[tuple[str, Sequence[Finding]]], steps: int
    ) -> None:
        """Train on random crops of ``examples``, given as (text, labelled spans) pairs."""
        symbols, starts = _concat_with_padding([text for text, _ in examples], gap=4)
        symbols = np.pad(symbols, (0, _CROP_LENGTH), constant_values=_PAD_SYMBOL)
        tags = np.zeros(len(symbols), np.intp)
        for offset, (_, spans) in zip(starts, examples):
            for kind, start, end in spans:
                tags[offset + start : offset + end] = 2 + 2 * self.kinds.index(kind)
                tags[offset + start] -= 1
        optimizer = Adam(self.weights)
        rng = np.random.default_rng(0)
        for step in range(steps):
            crops = np.arange(_CROP_LENGTH)[:, None] + rng.integers(
                0, len(tags) - _CROP_LENGTH, 32
            )
            _, gradients = self.gradients(symbols[crops], tags[crops])
            norm = np.sqrt(sum(np.square(grad).sum() for grad in gradients.values()))
            clipped = {
                name: grad / max(1, norm / 5) for name, grad in gradients.items()
            }
            optimizer.step(clipped, 0.04 * min(1, 2 * (1 - step / steps)))

    def _scores(self, symbols: np.ndarray) -> Iterator[np.ndarray]:
        """Yield emission scores for batches of consecutive windows, shaped (position, tag, window).

        Windows overlap by ``2 * MARGIN``. Each character is scored by the window that gives it at
        least ``MARGIN`` characters of context on both sides.
        """
        padding = (MARGIN, MARGIN + -len(symbols) % STRIDE)
        padded = np.pad(symbols, padding, constant_values=_PAD_SYMBOL)
        windows = sliding_window_view(padded, STRIDE + 2 * MARGIN)[::STRIDE]
        for batch in np.array_split(windows, -(-len(windows) // _WINDOW_BATCH_SIZE)):
            time_major = np.ascontiguousarray(batch.T)
            outputs = (output for *_, output in self._steps(time_major))
            yield self._emissions(outputs, time_major.shape)[MARGIN:-MARGIN]

    def find(self, texts: Sequence[str]) -> Iterator[list[Finding]]:
        """Yield each text's predicted spans, from the best tag sequence across all its windows.

        Texts never share a window, so a prediction is independent of other texts in the batch.
        """
        batch: list[str] = []
        batch_windows = 0
        for text in texts:
            text_windows = -(-(len(text) + MARGIN) // STRIDE)
            if batch and batch_windows + text_windows > _WINDOW_BATCH_SIZE:
                yield from self._decode(batch)
                batch, batch_windows = [], 0
            batch.append(text)
            batch_windows += text_windows
        if batch:
            yield from self._decode(batch)

    def _decode(self, texts: Sequence[str]) -> list[list[Finding]]:
        symbols, starts = _concat_with_padding(texts, gap=MARGIN, multiple=STRIDE)
        scores = np.concatenate(list(self._scores(symbols)), axis=2)
        positions, tags = decode_tags(
            scores, symbols != _PAD_SYMBOL, self.weights["transition"]
        )

        is_segment_start = np.diff(positions, prepend=-2) > 1
        kind_ids = (tags + 1) // 2
        run_starts = np.flatnonzero(
            is_segment_start | (tags % 2 == 1) | (np.diff(kind_ids, prepend=0) != 0)
        )
        findings: list[list[Finding]] = [[] for _ in texts]
        for run_start, length in zip(
            run_starts.tolist(), np.diff(run_starts, append=len(tags)).tolist()
        ):
            if kind_ids[run_start]:
                text_index = np.searchsorted(starts, positions[run_start], "right") - 1
                start = int(positions[run_start] - starts[text_index])
                findings[text_index].append(
                    (self.kinds[kind_ids[run_start] - 1], start, start + length)
                )
        return findings


def _concat_with_padding(
    texts: Sequence[str], gap: int, multiple: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated symbols and start offsets, right-padding each text by ``gap`` or more."""
    starts = sizes_to_offsets(
        [-(-(len(text) + gap) // multiple) * multiple for text in texts]
    )
    symbols = np.full(starts[-1], _PAD_SYMBOL, np.uint8)
    for start, text in zip(starts, texts):
        symbols[start : start + len(text)] = _encode_symbols(text)
    return symbols, starts[:-1]


def _crf_gradients(
    scores: np.ndarray, transition: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run forward-backward to get the mean window loss and its score and transition gradients."""
    log_norm = _logsumexp(scores, axis=1)
    emission = np.exp(scores - log_norm, dtype=np.float64)
    exp_transition = np.exp(transition, dtype=np.float64)
    alpha = np.empty_like(emission)
    beta = np.ones_like(emission)
    scale = np.empty(log_norm.shape)
    for step in range(len(emission)):
        unscaled_alpha = emission[step] * (
            exp_transition.T @ alpha[step - 1] if step else 1
        )
        scale[step] = unscaled_alpha.sum(axis=0)
        alpha[step] = unscaled_alpha / scale[step]
    emission /= scale
    for step in range(len(emission) - 1, 0, -1):
        beta[step - 1] = exp_transition @ (emission[step] * beta[step])

    one_hot = (tags[:, None] == np.arange(len(transition))[:, None]).astype(
        scores.dtype
    )
    observed_counts = (one_hot[:-1] @ one_hot[1:].transpose(0, 2, 1)).sum(axis=0)
    expected_counts = exp_transition * (
        alpha[:-1] @ (emission * beta)[1:].transpose(0, 2, 1)
    ).sum(axis=0)
    loss = (
        np.log(scale).sum()
        - (one_hot * (scores - log_norm)).sum()
        - (observed_counts * transition).sum()
    )
    num_windows = tags.shape[1]
    d_scores = ((alpha * beta - one_hot) / num_windows).astype(scores.dtype)
    return (
        loss / num_windows,
        d_scores,
        (expected_counts - observed_counts) / num_windows,
    )


def decode_tags(
    scores: np.ndarray, is_text: np.ndarray, transition: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best path across consecutive windows as (positions, tags); other tags are 0."""
    positions = _find_candidate_positions(scores, is_text, transition)
    positions = positions[is_text[positions]]
    window_indices, offsets = np.divmod(positions, len(scores))
    is_segment_start = np.diff(positions, prepend=-2) > 1
    return positions, _viterbi_decode(
        scores[offsets, :, window_indices], is_segment_start, transition
    )


def _find_candidate_positions(
    scores: np.ndarray, is_text: np.ndarray, transition: np.ndarray
) -> np.ndarray:
    """Return the positions where the best path may be in a span. All others have the outside tag.

    A run of span tags on the best path outscores tagging the same positions as outside. Assuming
    the best incoming transition for each tag gives an upper bound on that gain which is additive
    over positions. Prefix sums then find the positions that can lie in such a run, so ordinary text
    is pruned before decoding.
    """
    if len(transition) == 1:
        return np.empty(0, np.intp)
    relative = transition - transition[0, 0]
    max_incoming = relative[:, 1:].max(axis=0)
    max_exit = relative[1:, 0].max()
    upper_bounds = reduce(
        np.maximum,
        (scores[:, tag] + bonus for tag, bonus in enumerate(max_incoming, start=1)),
    )
    gains = np.where(is_text, (upper_bounds - scores[:, 0]).T.ravel(), -1e4)
    prefix_sums = np.zeros(len(gains) + 1)
    np.cumsum(gains, dtype=np.float64, out=prefix_sums[1:])
    max_gains = np.maximum.accumulate(prefix_sums[:0:-1])[::-1] - np.minimum.accumulate(
        prefix_sums[:-1]
    )
    return np.flatnonzero(max_gains + max_exit >= 0)


def _viterbi_decode(
    scores: np.ndarray, is_segment_start: np.ndarray, transition: np.ndarray
) -> np.ndarray:
    """Viterbi-decode each segment of rows, assuming the outside tag before and after it."""
    starts = np.flatnonzero(is_segment_start)
    lengths = np.diff(starts, append=len(scores))
    backpointers = np.zeros(scores.shape, np.uint8)
    tags = np.zeros(len(scores), np.intp)
    rows = starts
    remaining = lengths
    best = transition[0].astype(np.float64) + scores[starts]
    while len(rows):
        is_last = remaining == 1
        tags[rows[is_last]] = (best[is_last] + transition[:, 0]).argmax(axis=1)
        rows = rows[~is_last] + 1
        remaining = remaining[~is_last] - 1
        candidates = best[~is_last, :, None] + transition
        backpointers[rows] = candidates.argmax(axis=1)
        best = candidates.max(axis=1) + scores[rows]
    rows = starts + lengths - 1
    while len(rows := rows[~is_segment_start[rows]]):
        tags[rows - 1] = backpointers[rows, tags[rows]]
        rows = rows - 1
    return tags
