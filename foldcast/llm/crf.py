"""Linear-chain conditional random field. Tag 0 is "outside" and pads both ends of each sequence."""

import math
from functools import reduce

import numpy as np


def nll_gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the emission and transition gradients of the negative log-likelihood of ``tags``.

    Shapes are (steps, tags, batch) for ``emissions``, (from, to) for ``transitions`` and (steps,
    batch) for ``tags``. Both gradients are expected minus observed counts, via forward-backward.
    """
    num_steps, num_tags, batch_size = emissions.shape
    exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    boundary = np.zeros((num_tags, batch_size))
    boundary[0] = 1
    forward, backward = np.empty((2, num_steps + 1, num_tags, batch_size))
    forward[0] = backward[num_steps] = boundary
    for step in range(num_steps):
        alpha = exp_emissions[step] * (exp_transitions.T @ forward[step])
        forward[step + 1] = alpha / alpha.sum(axis=0)
        beta = exp_emissions[~step] * (exp_transitions @ backward[num_steps - step])
        backward[num_steps - step - 1] = beta / beta.sum(axis=0)

    joint = forward * (exp_transitions @ backward)
    norm = joint.sum(axis=1, keepdims=True)
    expected_transitions = exp_transitions * np.tensordot(
        forward / norm, backward, axes=([0, 2], [0, 2])
    )
    padded_tags = np.pad(tags, ((1, 1), (0, 0)))
    observed_transitions = np.bincount(
        (padded_tags[:-1] * num_tags + padded_tags[1:]).ravel(),
        minlength=num_tags * num_tags,
    )
    observed_tags = tags[:, None] == np.arange(num_tags)[:, None]
    return (joint / norm)[
        1:
    ] - observed_tags, expected_transitions - observed_transitions.reshape(
        num_tags, num_tags
    )


def find_candidate_positions(
    emissions: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return a mask of positions that need decoding; elsewhere the best tag is provably outside.

    ``emissions`` has shape (steps, tags, chunks), for consecutive chunks of one sequence, and the
    result has shape (chunks, steps). A position is unambiguous if the outside tag wins by a margin
    of 1, even with the best transitions into and out of another tag. Splitting a span costs at most
    ``radius``, so no optimal path extends a span across more unambiguous positions than that.
    """
    max_entry = transitions.max(axis=0) - transitions[0, 0]
    margin = 1 + transitions[:, 0].max() - transitions[0, 0]
    best_span_score = reduce(
        np.maximum,
        (emissions[:, tag] + max_entry[tag] for tag in range(1, len(max_entry))),
    )
    is_ambiguous = (best_span_score + margin >= emissions[:, 0]).T
    split_costs = (
        transitions[0, 0] - transitions[:, 0].min(),
        (transitions - transitions[0]).max(),
    )
    radius = math.ceil(max(split_costs))
    prefix_sums = np.cumsum(
        np.pad(is_ambiguous.ravel(), (radius + 1, radius), constant_values=True)
    )
    return (prefix_sums[2 * radius + 1 :] > prefix_sums[: is_ambiguous.size]).reshape(
        is_ambiguous.shape
    )


def viterbi_decode(
    emissions: np.ndarray, starts: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return Viterbi tags for the segments beginning at ``starts``, vectorized across segments."""
    lengths = np.diff(starts, append=len(emissions))
    longest_first = np.argsort(-lengths, kind="stable")
    starts = starts[longest_first]
    lengths = lengths[longest_first]
    active_counts = np.searchsorted(
        -lengths, -np.arange(lengths.max(initial=0))
    ).tolist()

    scores = transitions[0] + emissions[starts]
    backpointers = np.zeros(emissions.shape, np.int8)
    for step, num_active in enumerate(active_counts[1:], start=1):
        path_scores = scores[:num_active, :, None] + transitions
        positions = starts[:num_active] + step
        backpointers[positions], scores[:num_active] = (
            path_scores.argmax(axis=1),
            path_scores.max(axis=1) + emissions[positions],
        )

    tags = np.zeros(len(emissions), np.int8)
    current_tags = (scores + transitions[:, 0]).argmax(axis=1)
    for step, num_active in reversed(list(enumerate(active_counts))):
        positions = starts[:num_active] + step
        tags[positions] = current_tags[:num_active]
        current_tags[:num_active] = backpointers[positions, current_tags[:num_active]]
    return tags
