"""An inverted index for exact nearest neighbours, with block-max pruning (Ding and Suel, 2011)."""

from __future__ import annotations

import numpy as np

from tallyway.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
)

# Upper bounds and scores are summed in different orders, so they may differ by rounding error.
_ROUNDING_TOLERANCE = 1e-9


class BlockMaxIndex:
    """An index of sparse vectors with positive weights, searched by dot product with a query.

    Vectors get ids in input order and are split into blocks. Each term's posting list stores its
    maximum weight per block, which gives an upper bound on any score in that block. Blocks are
    scored in descending order of upper bound until no remaining block can improve the top k.
    """

    def __init__(
        self,
        lengths: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        vocabulary_size: int,
        block_size: int = 64,
    ):
        vector_ids = lengths_to_row_indices(lengths)
        self._block_size = block_size
        self._blocks = -(-len(lengths) // block_size)
        term_block_ids = (
            terms.astype(np.int64) * self._blocks + vector_ids // block_size
        )
        order = np.argsort(term_block_ids, kind="stable")
        self._places = (vector_ids[order] % block_size).astype(np.int32)
        self._weights = weights[order]
        self._offsets = lengths_to_offsets(
            np.bincount(term_block_ids, minlength=vocabulary_size * self._blocks)
        )
        maxima = np.zeros(vocabulary_size * self._blocks)
        np.maximum.at(maxima, term_block_ids, weights)
        self._maxima = maxima.reshape(vocabulary_size, self._blocks)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `count` vectors that share a term with the query.

        Ties go to the lower id.
        """
        upper_bounds = weights @ self._maxima[terms]
        pending_blocks = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 4
        while len(pending_blocks):
            batch_ids, batch_scores = self._open(
                pending_blocks[:batch_size], terms, weights
            )
            is_candidate = (
                batch_scores >= scores[-1]
                if len(top_ids) == count
                else batch_scores > 0
            )
            top_ids = np.append(top_ids, batch_ids[is_candidate])
            scores = np.append(scores, batch_scores[is_candidate])
            order = np.lexsort((top_ids, -scores))[:count]
            top_ids = top_ids[order]
            scores = scores[order]
            pending_blocks = pending_blocks[batch_size:]
            if len(top_ids) == count:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] + _ROUNDING_TOLERANCE >= scores[-1]
                ]
            batch_size *= 4
        return top_ids, scores

    def _open(
        self, blocks: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of all vectors in the given blocks."""
        block_size = self._block_size
        term_block_ids = (
            blocks[:, None] + terms.astype(np.int64) * self._blocks
        ).ravel()
        lengths = self._offsets[term_block_ids + 1] - self._offsets[term_block_ids]
        postings = concat_ranges(self._offsets[term_block_ids], lengths)
        block_idx, term_idx = np.divmod(lengths_to_row_indices(lengths), len(terms))
        products = self._weights[postings] * weights[term_idx]
        scores = np.bincount(
            block_idx * block_size + self._places[postings],
            products,
            len(blocks) * block_size,
        )
        return (blocks[:, None] * block_size + np.arange(block_size)).ravel(), scores
