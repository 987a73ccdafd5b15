"""Exchange clustering of words into Brown classes (Martin, Liermann and Ney, 1998)."""

import numpy as np

# Gains are precomputed in every slot for counts up to this limit, which covers nearly all counts.
_SMALL_COUNT_LIMIT = 4


def fit_exchange_clustering(
    bigrams: np.ndarray, classes: int, sweeps: int
) -> np.ndarray:
    """Assign a class to each unit of a square bigram count matrix. Class 0 is reserved for unit 0.

    Units are initialised round-robin in order of frequency. Each sweep then moves one unit at a
    time to the class that maximises the corpus likelihood under the class bigram model. Stops when
    a sweep moves no unit, or after `sweeps` sweeps.
    """
    frequencies = bigrams.sum(axis=1)
    movable_units = 1 + np.argsort(-frequencies[1:], kind="stable")
    labels = np.zeros(len(bigrams), np.int64)
    labels[movable_units] = 1 + np.arange(len(movable_units)) % (classes - 1)
    table = count_class_bigrams(bigrams, labels, classes)
    reversed_bigrams = bigrams.T.copy()

    for _ in range(sweeps):
        previous_labels = labels.copy()
        for unit in movable_units[frequencies[movable_units] > 0]:
            current_class = labels[unit]
            self_loops = bigrams[unit, unit]
            following = np.bincount(labels, bigrams[unit], classes)
            preceding = np.bincount(labels, reversed_bigrams[unit], classes)
            following[current_class] -= self_loops
            preceding[current_class] -= self_loops
            _add_unit_counts(table, current_class, -following, -preceding, -self_loops)
            gains = _compute_class_gains(table, following, preceding, self_loops)
            best_class = 1 + gains[1:].argmax()
            labels[unit] = (
                best_class
                if gains[best_class] > gains[current_class] + 1e-6
                else current_class
            )
            _add_unit_counts(table, labels[unit], following, preceding, self_loops)
        if (labels == previous_labels).all():
            break
    return labels


def count_class_bigrams(
    bigrams: np.ndarray, labels: np.ndarray, classes: int
) -> np.ndarray:
    """Aggregate unit bigram counts into a class bigram count matrix."""
    membership = np.eye(classes)[labels]
    return membership.T @ bigrams @ membership


def log_likelihood(table: np.ndarray) -> float:
    """Return the part of the corpus log-likelihood that depends on the class assignment."""
    marginals = np.append(table.sum(axis=0), table.sum(axis=1))
    return float(_x_log_x(table).sum() - _x_log_x(marginals).sum())


def find_best_classes(
    table: np.ndarray,
    labels: np.ndarray,
    words: np.ndarray,
    slots: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Return each word's maximum-likelihood class, assuming all other words keep their `labels`.

    `words` (sorted), `slots` and `counts` form a sparse matrix of neighbour counts. There is one
    slot per following class, one per preceding class, and two for the word following and preceding
    itself. Every word must have as many preceding as following neighbours. No word enters or leaves
    class 0.
    """
    classes = len(table)
    word_ids = np.arange(len(labels))
    num_slots = 2 * classes + 2
    starts = words.searchsorted(word_ids)
    neighbour_counts = np.zeros(
        (len(labels), num_slots), np.min_scalar_type(counts.max())
    )
    neighbour_counts.put(words * num_slots + slots, counts)
    cells = np.vstack([table.T, table, np.zeros((2, classes))])
    class_totals = table.sum(axis=0)
    frequencies = np.add.reduceat(counts, starts) // 2

    # Order the gain rows by descending number of slots, so that each step updates a prefix.
    lengths = np.diff(starts, append=len(words))
    order = np.argsort(-lengths)
    rank = np.empty_like(word_ids)
    rank[order] = word_ids
    unique_freqs, freq_idx = np.unique(frequencies[order], return_inverse=True)
    gains = (-2 * _x_log_x_delta(class_totals, unique_freqs[:, None])).take(
        freq_idx, axis=0
    )
    slot_gains, gain_idx = _compute_slot_gains(cells, slots, counts)
    sorted_starts = starts[order]
    for step, num_active in enumerate(
        len(labels) - np.cumsum(np.bincount(lengths))[:-1]
    ):
        gains[:num_active] += slot_gains.take(
            gain_idx.take(sorted_starts[:num_active] + step), axis=0
        )

    # Correct for the cells shared by the old and new class, which receive more than one update.
    same_class_counts = [
        neighbour_counts[word_ids, labels + offset].astype(float)
        for offset in (0, classes)
    ]
    flat_gains = gains.ravel()
    diagonal = table.diagonal().copy()
    removal_deltas = np.zeros(len(labels))
    for offset, opposite_counts in zip((0, classes), reversed(same_class_counts)):
        entry_idx = np.flatnonzero((slots >= offset) & (slots < offset + classes))
        word = words.take(entry_idx)
        slot = slots.take(entry_idx)
        count = counts.take(entry_idx).astype(float)
        old_class = labels.take(word)
        new_class = slot - offset
        cell = cells.take(slot * classes + old_class)
        flat_idx = rank.take(word) * classes + new_class
        delta = _x_log_x_delta(cell, -count)
        removal_deltas += np.bincount(
            word, delta * (new_class != old_class), len(labels)
        )
        added = opposite_counts.take(word)
        overlap = np.flatnonzero(added > 0)
        flat_gains[flat_idx[overlap]] += (
            _x_log_x_delta(cell[overlap] + added[overlap], -count[overlap])
            - delta[overlap]
        )
        if offset:
            following = neighbour_counts.take(word * num_slots + new_class)
            overlap = np.flatnonzero(following > 0)
            flat_gains[flat_idx[overlap]] += _interaction_gain(
                diagonal[new_class[overlap]], following[overlap], count[overlap]
            )
    self_loops = neighbour_counts[:, -1]
    word = np.flatnonzero(self_loops)
    new_diagonal = (
        diagonal + neighbour_counts[word, :classes] + neighbour_counts[word, classes:-2]
    )
    gains[rank[word]] += _x_log_x_delta(new_diagonal, self_loops[word, None])

    gains[rank, labels] = current_gains = (
        2 * _x_log_x_delta(class_totals[labels], -frequencies)
        - removal_deltas
        - _x_log_x_delta(diagonal[labels], -sum(same_class_counts) - self_loops)
    )
    gains[:, 0] = -np.inf
    best_classes = gains.argmax(axis=1)[rank]
    return np.where(
        (labels > 0) & (gains[rank, best_classes] > current_gains + 1e-6),
        best_classes,
        labels,
    )


def _compute_slot_gains(
    cells: np.ndarray, slots: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a lookup table of per-class gains by (count, slot), and each entry's row in it."""
    num_slots = len(cells)
    num_small_keys = _SMALL_COUNT_LIMIT * num_slots
    gain_idx = (counts - 1) * num_slots + slots
    large_idx = np.flatnonzero(gain_idx >= num_small_keys)
    large_keys, inverse = np.unique(gain_idx[large_idx], return_inverse=True)
    gain_idx[large_idx] = num_small_keys + inverse
    count_minus_one, slot = np.divmod(
        np.append(np.arange(num_small_keys), large_keys), num_slots
    )
    updated_cells = cells.take(slot, axis=0)
    updated_cells += np.where(slot < num_slots - 2, count_minus_one + 1.0, 0)[:, None]
    slot_gains = _x_log_x(updated_cells)
    slot_gains -= _x_log_x(cells).take(slot, axis=0)
    return slot_gains, gain_idx


def _x_log_x_delta(cells: np.ndarray, delta: np.ndarray) -> np.ndarray:
    return _x_log_x(cells + delta) - _x_log_x(cells)


def _interaction_gain(
    cells: np.ndarray, delta_a: np.ndarray, delta_b: np.ndarray
) -> np.ndarray:
    """Return the joint gain of two updates to the same cells minus their individual gains."""
    return _x_log_x_delta(cells + delta_b, delta_a) - _x_log_x_delta(cells, delta_a)


def _add_unit_counts(
    table: np.ndarray,
    label: int,
    following: np.ndarray,
    preceding: np.ndarray,
    self_loops: float,
) -> None:
    table[label] += following
    table[:, label] += preceding
    table[label, label] += self_loops


def _compute_class_gains(
    table: np.ndarray, following: np.ndarray, preceding: np.ndarray, self_loops: float
) -> np.ndarray:
    """Return the log-likelihood gain of adding a unit with these neighbour counts to each class."""
    baseline = _x_log_x(table)
    diagonal = table.diagonal()
    row_gains = _x_log_x(table + following) - baseline
    column_gains = _x_log_x(table + preceding[:, None]) - baseline
    diagonal_gains = (
        _x_log_x(diagonal + following + preceding + self_loops) - baseline.diagonal()
    )
    cell_gains = (
        row_gains.sum(axis=1)
        + column_gains.sum(axis=0)
        - (row_gains + column_gains).diagonal()
        + diagonal_gains
    )
    # A class's marginals include its bigrams with the unit, whichever class the unit is assigned to.
    marginals = (
        (table.sum(axis=1) + preceding, following.sum()),
        (table.sum(axis=0) + following, preceding.sum()),
    )
    return cell_gains - sum(
        _x_log_x(total + added + self_loops) - _x_log_x(total)
        for total, added in marginals
    )


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    values = np.maximum(counts, 1.0)
    np.log(values, out=values)
    values *= counts
    return values
