"""A linear-chain conditional random field. `transitions[a, b]` scores tag b after tag a; tag 0 is plain text."""

import numpy as np


def loss_and_gradients(
    scores: np.ndarray, tags: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of `tags` (time, window) and its gradients w.r.t. scores and transitions."""
    num_steps, num_tags, _ = scores.shape
    scores = scores - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions)
    forward = np.empty_like(scores)
    backward = np.ones_like(scores)
    scale = np.empty_like(scores[:, :1])
    for t in range(num_steps):
        unnormalized = exp_scores[t] * (exp_transitions.T @ forward[t - 1] if t else 1)
        scale[t] = unnormalized.sum(axis=0)
        forward[t] = unnormalized / scale[t]
    exp_scores /= scale
    for t in range(num_steps - 1, 0, -1):
        backward[t - 1] = exp_transitions @ (exp_scores[t] * backward[t])

    one_hot = (tags[:, None] == np.arange(num_tags)[:, None]).astype(scores.dtype)
    observed_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    expected_counts = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(scale).sum()
        - (scores * one_hot).sum()
        - (transitions * observed_counts).sum()
    )
    return loss, forward * backward - one_hot, expected_counts - observed_counts


def independent_loss(scores: np.ndarray, tags: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the softmax cross-entropy loss (the CRF loss without transitions) and its gradient w.r.t. scores."""
    scores = scores - scores.max(axis=1, keepdims=True)
    scores -= np.log(np.exp(scores).sum(axis=1, keepdims=True))
    one_hot = tags[:, None] == np.arange(scores.shape[1])[:, None]
    return -scores[one_hot].sum(), np.exp(scores) - one_hot


def max_transition_gain(transitions: np.ndarray) -> float:
    """Return the maximum score advantage that transitions can give another tag over tag 0.

    Wherever tag 0 outscores all other tags by more than this margin, every optimal path uses it. These positions
    split a text into segments that can be decoded independently without changing the overall best path.
    """
    incoming_gain = (transitions - transitions[:, :1]).max(axis=0)
    outgoing_gain = (transitions - transitions[:1]).max(axis=1)
    return (incoming_gain + outgoing_gain).max()


def viterbi_decode(
    scores: np.ndarray, starts: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode `scores` (position, tag) in segments beginning at `starts`, assuming tag 0 before and after each."""
    lengths = np.diff(starts, append=len(scores))
    order = np.argsort(-lengths)
    starts, lengths = starts[order], lengths[order]
    active_counts = np.searchsorted(
        -lengths, -np.arange(lengths.max(initial=0))
    ).tolist()
    best_scores = np.full((len(starts), len(transitions)), -np.inf)
    best_scores[:, 0] = 0
    backpointers = np.empty(scores.shape, np.uint8)
    for t, num_active in enumerate(active_counts):
        positions = starts[:num_active] + t
        candidate_scores = best_scores[:num_active, :, None] + transitions
        backpointers[positions] = candidate_scores.argmax(axis=1)
        best_scores[:num_active] = candidate_scores.max(axis=1) + scores[positions]

    tags = np.empty(len(scores), np.int64)
    current_tags = (best_scores + transitions[:, 0]).argmax(axis=1)
    for t, num_active in reversed(list(enumerate(active_counts))):
        positions = starts[:num_active] + t
        tags[positions] = current_tags[:num_active]
        current_tags[:num_active] = backpointers[positions, current_tags[:num_active]]
    return tags
