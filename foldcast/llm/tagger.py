"""A character-level BiLSTM-CRF sequence tagger, small enough to run over an entire corpus.

Gate activations are piecewise linear, so a step needs no exponentials. Cell states are clipped, so
long texts cannot push them outside the range seen in training. The batch dimension is the last
axis of each array, and both directions are computed in a single matrix multiplication.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from foldcast.llm import crf
from foldcast.llm.words import lengths_to_offsets, concat_ranges

# Each ASCII character has its own code. These two represent non-ASCII characters and padding.
_OTHER, _PADDING = 128, 129
_WINDOWS_PER_BATCH = 512
_TRAINING_MARGIN = 3.0


class Span(NamedTuple):
    """A labelled range of text, from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


Example = tuple[str, Sequence[Span]]


class Weights(NamedTuple):
    """The trainable model parameters.

    For each direction, ``gates`` maps the embedding, hidden state and a bias term to the input,
    forget and output gates and the candidate cell state. ``output`` projects the hidden state to
    that direction's contribution to the emission scores.
    """

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    offsets: np.ndarray
    transitions: np.ndarray


def _encode_chars(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    return np.minimum(code_points, _OTHER).astype(np.uint8)


def _run_lstm(weights: Weights, codes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each step's inputs, gates, cell states and hidden states.

    The yielded buffers are reused and overwritten by the next step.
    """
    embedding_dim = len(weights.embedding)
    hidden_size = weights.output.shape[2]
    batch_size = codes.shape[1]
    inputs = np.zeros(
        (2, embedding_dim + hidden_size + 1, batch_size), weights.gates.dtype
    )
    inputs[:, -1] = 1
    gates = np.empty((2, 4 * hidden_size, batch_size), inputs.dtype)
    cells, states = np.zeros((2, 2, hidden_size, batch_size), inputs.dtype)
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=1)
    sigmoid_gates, (minus_one, zero, one) = gates[:, : 3 * hidden_size], np.array(
        [-1, 0, 1], inputs.dtype
    )
    for forward_codes, backward_codes in zip(codes, codes[::-1]):
        weights.embedding.take(
            forward_codes, axis=1, out=inputs[0, :embedding_dim], mode="wrap"
        )
        weights.embedding.take(
            backward_codes, axis=1, out=inputs[1, :embedding_dim], mode="wrap"
        )
        inputs[:, embedding_dim:-1] = states
        np.matmul(weights.gates, inputs, out=gates)
        sigmoid_gates.clip(zero, one, out=sigmoid_gates)
        candidate.clip(minus_one, one, out=candidate)
        cells *= forget_gate
        cells += np.multiply(input_gate, candidate, out=states)
        cells.clip(minus_one, one, out=cells)
        np.multiply(output_gate, cells, out=states)
        yield inputs, gates, cells, states


def compute_emissions(weights: Weights, codes: np.ndarray) -> np.ndarray:
    """Return emission scores of shape (steps, tags, batch) for codes of shape (steps, batch)."""
    emissions = np.empty(
        (len(codes), len(weights.offsets), codes.shape[1]), weights.gates.dtype
    )
    emissions[:] = weights.offsets
    for step, (*_, states) in enumerate(_run_lstm(weights, codes)):
        forward_scores, backward_scores = weights.output @ states
        emissions[step] += forward_scores
        emissions[~step] += backward_scores
    return emissions


def likelihood_gradients(
    weights: Weights,
    codes: np.ndarray,
    tags: np.ndarray,
    handicap: float = _TRAINING_MARGIN,
) -> Weights:
    """Compute the gradient of the negative log-likelihood of ``tags`` by backpropagation through time.

    ``handicap`` is added to the score of every incorrect tag (softmax-margin loss), which trains
    the model to score the correct tag higher by a clear margin.
    """
    activations = [
        [values.copy() for values in step] for step in _run_lstm(weights, codes)
    ]
    inputs, gates, cells, states = map(np.stack, zip(*activations))
    direction_scores = weights.output @ states
    embedding_dim = len(weights.embedding)
    emissions = direction_scores[:, 0] + direction_scores[::-1, 1] + weights.offsets
    emissions = emissions + handicap * (
        tags[:, None] != np.arange(len(weights.offsets))[:, None]
    )
    grad_emissions, grad_transitions = crf.nll_gradients(
        emissions, weights.transitions, tags
    )
    grad_scores = np.stack([grad_emissions, grad_emissions[::-1]], axis=1).astype(
        states.dtype
    )

    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
    prev_cells = np.concatenate([np.zeros_like(cells[:1]), cells[:-1]])
    grad_gates = np.concatenate([candidate, prev_cells, cells, input_gate], axis=2)
    grad_gates *= (np.abs(gates) < 1) & (gates != 0)
    grad_states = weights.output.mT @ grad_scores
    is_unclipped = np.abs(cells) < 1
    grad_inputs = np.zeros_like(inputs)
    gate_weights_t = weights.gates.mT.copy()
    grad_state = grad_cell = 0
    for step in reversed(range(len(codes))):
        grad_state = grad_state + grad_states[step]
        grad_cell = (grad_cell + grad_state * output_gate[step]) * is_unclipped[step]
        grad_gates[step] *= np.concatenate(
            [grad_cell, grad_cell, grad_state, grad_cell], axis=1
        )
        np.matmul(gate_weights_t, grad_gates[step], out=grad_inputs[step])
        grad_state = grad_inputs[step, :, embedding_dim:-1]
        grad_cell = grad_cell * forget_gate[step]

    grad_embedded = (
        grad_inputs[:, 0, :embedding_dim] + grad_inputs[::-1, 1, :embedding_dim]
    ).transpose(1, 0, 2)
    return Weights(
        np.stack(
            [
                np.bincount(codes.ravel(), row.ravel(), _PADDING + 1)
                for row in grad_embedded
            ]
        ),
        (grad_gates @ inputs.mT).sum(axis=0),
        (grad_scores @ states.mT).sum(axis=0),
        grad_emissions.sum(axis=(0, 2))[:, None],
        grad_transitions,
    )


@dataclass(frozen=True)
class Tagger:
    """A trained BIO tagger. Tag 0 is "outside", and each kind has a "begin" and an "inside" tag.

    Texts are processed in windows of ``core`` characters, with ``margin`` characters of overlap on
    each side.
    """

    kinds: tuple[str, ...]
    weights: Weights
    core: int = 256
    margin: int = 24

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the predicted spans for each text, without truncating it.

        Where windows overlap, a character is scored by the window with more context around it.
        Viterbi decoding then runs across the full text, so spans can cross window boundaries.
        """
        lengths = np.array([len(text) for text in texts], np.int64)
        window_counts = -(-lengths // self.core)
        text_offsets = (
            lengths_to_offsets(window_counts * self.core + self.margin) + self.margin
        )
        padded_codes = np.full(text_offsets[-1] + self.core, _PADDING, np.uint8)
        for text, offset in zip(texts, text_offsets.tolist()):
            padded_codes[offset : offset + len(text)] = _encode_chars(text)
        core_starts = np.repeat(
            text_offsets[:-1], window_counts
        ) + self.core * concat_ranges(np.zeros_like(window_counts), window_counts)
        spans_by_text = [[] for _ in texts]
        if not len(core_starts):
            return spans_by_text

        batches = np.array_split(
            core_starts, -(-len(core_starts) // _WINDOWS_PER_BATCH)
        )
        positions, scores = map(
            np.concatenate,
            zip(*(self._contested(padded_codes, batch) for batch in batches)),
        )
        run_starts = np.flatnonzero(np.diff(positions, prepend=-2) > 1)
        tags = crf.viterbi_decode(scores, run_starts, self.weights.transitions)
        positions = positions[tags > 0]
        tags = tags[tags > 0]
        kind_ids = (tags - 1) // 2
        is_boundary = (np.diff(positions, prepend=-2) > 1) | (
            np.diff(kind_ids, prepend=-1) != 0
        )
        begin_indices = np.flatnonzero(is_boundary | (tags % 2 == 1))
        text_indices = (
            np.searchsorted(text_offsets, positions[begin_indices], side="right") - 1
        )
        starts = positions[begin_indices] - text_offsets[text_indices]
        sizes = np.diff(begin_indices, append=len(positions))
        for text_index, kind_id, start, size in np.stack(
            [text_indices, kind_ids[begin_indices], starts, sizes]
        ).T.tolist():
            spans_by_text[text_index].append(
                Span(self.kinds[kind_id], start, start + size)
            )
        return spans_by_text

    def _contested(
        self, padded_codes: np.ndarray, core_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted positions in these cores that may be in a span, and their emissions."""
        codes = padded_codes[
            np.arange(-self.margin, self.core + self.margin)[:, None] + core_starts
        ]
        core_slice = slice(self.margin, self.margin + self.core)
        emissions = compute_emissions(self.weights, codes.astype(np.intp))[core_slice]
        is_candidate = crf.find_candidate_positions(emissions, self.weights.transitions)
        window, step = np.nonzero(is_candidate & (codes[core_slice] != _PADDING).T)
        return core_starts[window] + step, emissions[step, :, window]


def init_weights(
    n_tags: int, width: int, hidden: int, random: np.random.Generator
) -> Weights:
    """Initialize random weights, clustering the embeddings of digits, letters and whitespace by class."""
    embedding = random.normal(0, 0.7, (width, _PADDING + 1))
    for is_in_class in (str.isdigit, str.isalpha, str.isspace):
        class_codes = [code for code in range(_OTHER) if is_in_class(chr(code))]
        embedding[:, class_codes] = (
            random.normal(0, 0.7, (width, 1)) + embedding[:, class_codes] / 5
        )
    gates = random.normal(
        0, 0.4 / np.sqrt(width + hidden), (2, 4 * hidden, width + hidden + 1)
    )
    gates[:, : 3 * hidden] /= 4
    gates[:, :, -1] = np.repeat([0.3, 0.8, 0.6, 0], hidden)
    output = random.normal(0, 0.3, (2, n_tags, hidden))
    arrays = embedding, gates, output, 2 * np.eye(n_tags, 1), np.zeros((n_tags, n_tags))
    return Weights(*(array.astype(np.float32) for array in arrays))


def _crop_examples(
    examples: Sequence[Example], kinds: Sequence[str], length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the codes and tags of all examples as padded crops of ``length``, one per column.

    Crop boundaries fall between spans where possible.
    """
    codes, tags = [], []
    for text, spans in examples:
        text_tags = np.zeros(len(text) + length + 1, np.int64)
        start = 0
        for kind, span_start, span_end in spans:
            text_tags[span_start:span_end] = 2 * kinds.index(kind) + 2
            text_tags[span_start] -= 1
        while start < len(text):
            next_tags = text_tags[start + 1 : start + length + 1]
            split_points = np.flatnonzero((next_tags == 0) | (next_tags % 2 == 1))
            size = min(
                split_points[-1] + 1 if len(split_points) else length, len(text) - start
            )
            codes.append(np.full(length, _PADDING))
            tags.append(np.zeros(length, np.int64))
            codes[-1][:size] = _encode_chars(text[start : start + size])
            tags[-1][:size] = text_tags[start : start + size]
            start += size
    return np.array(codes).T, np.array(tags).T


def fit_tagger(
    examples: Sequence[Example],
    kinds: Sequence[str],
    hidden: int = 12,
    steps: int = 500,
    batch: int = 64,
    length: int = 64,
    seed: int = 0,
) -> Tagger:
    """Train a tagger with Adam for ``steps`` mini-batches of ``length``-character crops."""
    rng = np.random.default_rng(seed)
    weights = init_weights(2 * len(kinds) + 1, width=7, hidden=hidden, random=rng)
    codes, tags = _crop_examples(examples, kinds, length)
    if not codes.size:
        raise ValueError("There is no text to learn from")
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    learning_rates = Weights(
        embedding=0.03, gates=0.015, output=0.08, offsets=0.08, transitions=0.03
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(codes.shape[1], size=batch)
        gradients = likelihood_gradients(
            weights, codes.take(batch_indices, 1), tags.take(batch_indices, 1)
        )
        norm = max(
            np.sqrt(sum(np.square(gradient).sum() for gradient in gradients)), batch
        )
        lr_scale = (
            min(1, 2 - 2 * (step - 1) / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment, lr in zip(
            weights, gradients, first_moments, second_moments, learning_rates
        ):
            first_moment += 0.1 * (grad / norm - first_moment)
            second_moment += 0.01 * (np.square(grad / norm) - second_moment)
            param -= lr * lr_scale * first_moment / (np.sqrt(second_moment) + 1e-6)
    return Tagger(tuple(kinds), weights)
