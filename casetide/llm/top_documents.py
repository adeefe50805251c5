"""Top-k retrieval for one query over one index segment, using the hybrid algorithm of Fontoura et al. (2011).

Short posting lists are summed term-at-a-time into accumulators. These then act as one more list, with its
own upper bound, in a document-at-a-time pass over the long lists with MaxScore pruning (Turtle and Flood,
1995). Rare terms have the highest weights, so the accumulators also give that pass a high initial threshold.
"""

import heapq
import itertools
from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Postings(NamedTuple):
    """A term's posting list: ascending segment-local doc ids (``places``), their ``impacts`` and the maximum impact."""

    places: np.ndarray
    impacts: np.ndarray
    max_impact: int


# Each term contributes weight * impact to a document's score.
WeightedTerm = tuple[int, Postings]

_EXHAUSTED = 1 << 62


def top_documents(
    terms: Sequence[WeightedTerm], k: int, max_short_postings: float
) -> list[tuple[int, int]]:
    """Return the top ``k`` (doc id, score) pairs, ordered by descending score and then ascending doc id.

    Lists with at most ``max_short_postings`` entries count as short. This cutoff does not affect the result.
    """
    short_terms = [term for term in terms if len(term[1].places) <= max_short_postings]
    long_terms = [term for term in terms if len(term[1].places) > max_short_postings]
    cursors = sorted(
        itertools.starmap(_PostingCursor, long_terms), key=lambda cursor: cursor.bound
    )
    doc_ids, partial_scores = _score_term_at_a_time(short_terms)
    threshold = _estimate_initial_threshold(doc_ids, partial_scores, long_terms, k)
    if len(doc_ids):
        is_candidate = (
            partial_scores + sum(cursor.bound for cursor in cursors) >= threshold
        )
        cursors.append(
            _PostingCursor(
                1,
                Postings(
                    doc_ids[is_candidate],
                    partial_scores[is_candidate],
                    int(partial_scores.max()),
                ),
            )
        )
    return _search_document_at_a_time(cursors, k, threshold)


class _PostingCursor:
    """A posting list cursor. ``place`` is the current doc id and ``bound`` the maximum score contribution."""

    __slots__ = ("_at", "_impacts", "_places", "_weight", "bound", "place")

    def __init__(self, weight: int, postings: Postings):
        self._weight, self._at = weight, 0
        self._places = memoryview(postings.places)
        self._impacts = memoryview(postings.impacts)
        self.bound = weight * postings.max_impact
        self.place = self._places[0]

    def take(self, doc_id: int) -> int:
        """Advance past ``doc_id`` and return this list's contribution to its score."""
        if self.place > doc_id:
            return 0
        doc_ids, score = self._places, 0
        index = bisect_left(doc_ids, doc_id, self._at)
        if index < len(doc_ids) and doc_ids[index] == doc_id:
            score = self._weight * self._impacts[index]
            index += 1
        self._at, self.place = index, (
            doc_ids[index] if index < len(doc_ids) else _EXHAUSTED
        )
        return score


def _score_term_at_a_time(
    terms: Sequence[WeightedTerm],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the doc ids found in any of the posting lists and their accumulated scores."""
    accumulators = np.zeros(
        max((postings.places[-1] + 1 for _, postings in terms), default=0), np.int64
    )
    for weight, postings in terms:
        accumulators[postings.places] += weight * postings.impacts
    doc_ids = np.flatnonzero(accumulators)
    return doc_ids, accumulators[doc_ids]


def _estimate_initial_threshold(
    doc_ids: np.ndarray,
    partial_scores: np.ndarray,
    long_terms: Sequence[WeightedTerm],
    k: int,
) -> int:
    """Return a lower bound on the k-th best score: the minimum full score among the top ``k`` accumulators."""
    if len(doc_ids) < k:
        return 1
    top_indices = np.argpartition(partial_scores, -k)[-k:]
    doc_ids = doc_ids[top_indices]
    scores = partial_scores[top_indices]
    for weight, postings in long_terms:
        indices = np.minimum(
            postings.places.searchsorted(doc_ids), len(postings.places) - 1
        )
        scores += (
            weight * postings.impacts[indices] * (postings.places[indices] == doc_ids)
        )
    return int(scores.min())


def _search_document_at_a_time(
    cursors: Sequence[_PostingCursor], k: int, threshold: int
) -> list[tuple[int, int]]:
    """Return the top ``k`` documents that score at least ``threshold``.

    The leading cursors whose bounds sum to less than the threshold are non-essential and generate no candidates.
    They are only probed for candidates from the essential cursors, while those can still reach the threshold.
    """
    cumulative_bounds = list(itertools.accumulate(cursor.bound for cursor in cursors))
    heap: list[tuple[int, int]] = []
    while True:
        n_non_essential = bisect_left(cumulative_bounds, threshold)
        essential = cursors[n_non_essential:]
        doc_id = min([cursor.place for cursor in essential], default=_EXHAUSTED)
        if doc_id == _EXHAUSTED:
            return [
                (-neg_doc_id, score) for score, neg_doc_id in sorted(heap, reverse=True)
            ]
        score = sum([cursor.take(doc_id) for cursor in essential])
        for index in reversed(range(n_non_essential)):
            if score + cumulative_bounds[index] < threshold:
                break
            score += cursors[index].take(doc_id)
        if score >= threshold:
            (heapq.heappush if len(heap) < k else heapq.heapreplace)(
                heap, (score, -doc_id)
            )
            if len(heap) == k:
                # Ties go to the lower doc id, so later documents need a strictly higher score.
                threshold = heap[0][0] + 1
