"""Batched Viterbi decoding with a constant penalty for switching labels."""

import numpy as np

from weatherlake.llm.texts import segment_positions

BLOCK_STEPS = 64


def decode_spans(
    scores: np.ndarray, offsets: np.ndarray, prior: np.ndarray, penalty: float
) -> tuple[np.ndarray, ...]:
    """Return the start index and label of each span in the highest-scoring path, in order.

    ``scores`` has shape (labels, steps), and ``offsets`` holds the sequence boundaries. A path's score
    is the ``prior`` of its first label plus its per-step scores, minus ``penalty`` per label switch.
    """
    non_empty = np.diff(offsets) > 0
    sequence_starts = offsets[:-1][non_empty]
    ends = offsets[1:][non_empty]
    is_switch, backpointers, labels = _forward_pass(
        scores, sequence_starts, ends, prior, penalty
    )
    is_switch[:, sequence_starts] = True

    # Backtrack: each span starts at the most recent switch into its label.
    switch_indices = np.flatnonzero(is_switch)
    num_steps = is_switch.shape[1]
    label_by_start = np.full(num_steps, -1)
    while len(ends):
        starts = (
            switch_indices[
                np.searchsorted(switch_indices, labels * num_steps + ends) - 1
            ]
            % num_steps
        )
        label_by_start[starts] = labels
        unfinished = starts > sequence_starts
        sequence_starts = sequence_starts[unfinished]
        ends = starts[unfinished]
        labels = backpointers[ends]
    starts = np.flatnonzero(label_by_start >= 0)
    return starts, label_by_start[starts]


def _forward_pass(
    scores: np.ndarray,
    sequence_starts: np.ndarray,
    sequence_ends: np.ndarray,
    prior: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, ...]:
    """Return a per-step mask of labels best reached by a switch, the backpointers, and each sequence's final label.

    To keep the number of array operations independent of sequence length, sequences are split into
    blocks that are processed together from a speculative initial state. A block is recomputed whenever
    its initial state differs from the previous block's final state. No label trails the best by more than
    ``penalty``, so the initial state soon stops mattering and two passes usually give the exact result.
    """
    pad_index = scores.shape[1]
    scores = np.pad(scores, ((0, 0), (0, 1)))
    is_switch = np.zeros(scores.shape, dtype=bool)
    backpointers = np.zeros(pad_index + 1, dtype=np.int64)

    block_counts = -((sequence_starts - sequence_ends) // BLOCK_STEPS)
    block_starts = np.repeat(
        sequence_starts, block_counts
    ) + BLOCK_STEPS * segment_positions(block_counts)
    block_sequence_ends = np.repeat(sequence_ends, block_counts)
    is_last = block_starts + BLOCK_STEPS >= block_sequence_ends
    initial_states = np.repeat(
        prior[:, None] - prior.max(), len(block_starts), axis=1
    ).astype(scores.dtype)
    final_states = np.zeros_like(initial_states)

    stale = np.arange(len(block_starts))
    while len(stale):
        state = initial_states.take(stale, axis=1)
        starts = block_starts[stale]
        limits = block_sequence_ends[stale]
        positions = starts
        for step in range(1, BLOCK_STEPS + 1):
            state += scores.take(positions, axis=1)
            state -= state.max(axis=0)
            # Positions past the end of a sequence map to the zero-score padding column.
            positions = np.where(starts + step < limits, starts + step, pad_index)
            backpointers[positions], is_switch[:, positions] = (
                state.argmax(axis=0),
                state < -penalty,
            )
            np.maximum(
                state,
                np.where(positions == pad_index, -np.inf, -penalty).astype(state.dtype),
                out=state,
            )
        final_states[:, stale] = state
        predecessors = stale[~is_last[stale]]
        stale = (
            predecessors[
                (
                    final_states[:, predecessors] != initial_states[:, predecessors + 1]
                ).any(axis=0)
            ]
            + 1
        )
        initial_states[:, stale] = final_states[:, stale - 1]
    return is_switch, backpointers, final_states[:, is_last].argmax(axis=0)
