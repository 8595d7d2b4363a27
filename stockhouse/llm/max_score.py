"""MaxScore top-k retrieval with term-pair upper bounds, run by each task on one index segment at a time.

Query terms are sorted by ascending weight. The leading terms whose combined upper bound is below the
current top-k threshold are non-essential: a document containing only those terms can be skipped. Only
essential posting lists generate candidates; the others are probed for candidates that can still qualify.

Summing per-term maximum impacts assumes that a single document attains all of them. A precomputed pair
stores the maximum combined impact of its two terms, which is often no higher than either term's maximum.
Disjoint pairs give tighter bounds, so more lists are non-essential and candidates are pruned earlier
(Kumar, Punera, Suel and Vassilvitskii, "Top-k aggregation using intersections of ranked inputs", 2009).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

# Document numbers are local to a segment, and a posting's saturation is below one million.
NUMBER = np.dtype("<u2")
SATURATION = np.dtype("<u4")

# Candidates scored per requested hit to seed the threshold. The value does not affect the results.
_TRIES_PER_HIT = 5


class TermPostingList(NamedTuple):
    """A term's postings by ascending document number. Each impact is ``weight`` times the posting's saturation."""

    term: str
    weight: int
    numbers: np.ndarray
    saturations: np.ndarray
    max_impact: int

    def impacts(self) -> np.ndarray:
        return self.saturations * np.int64(self.weight)

    def impacts_on(self, doc_numbers: np.ndarray) -> np.ndarray:
        """Look up impacts for the given documents (0 where the term is absent), skipping all other postings."""
        indices = self.numbers.searchsorted(doc_numbers)
        is_present = self.numbers.take(indices, mode="clip") == doc_numbers
        return (
            self.saturations.take(indices, mode="clip")
            * is_present
            * np.int64(self.weight)
        )


class PairPostingList(NamedTuple):
    """Documents containing both terms of a pair, by descending combined impact, and the maximum of those impacts."""

    numbers: np.ndarray
    max_impact: int


@dataclass
class Segment:
    """A segment's document ids and pair posting lists, keyed by lower-weight term and then higher-weight term."""

    doc_ids: np.ndarray | None = None
    pairs: dict[str, dict[str, PairPostingList]] = field(default_factory=dict)


def intersection(first: TermPostingList, second: TermPostingList) -> PairPostingList:
    """Intersect two posting lists. This is fastest when ``second`` is the shorter list."""
    first_impacts = first.impacts_on(second.numbers)
    shared_indices = np.flatnonzero(first_impacts)
    combined_impacts = (first_impacts + second.impacts())[shared_indices]
    return PairPostingList(
        second.numbers[shared_indices[np.argsort(-combined_impacts)]],
        int(combined_impacts.max(initial=0)),
    )


def get_pair_postings(
    posting_lists: Sequence[TermPostingList], segment: Segment
) -> dict[tuple[int, int], PairPostingList]:
    """Return the stored pair postings for these terms, keyed by the terms' indices in ``posting_lists``."""
    index_by_term = {
        postings.term: index for index, postings in enumerate(posting_lists)
    }
    return {
        (index, index_by_term[partner]): partners[partner]
        for term, index in index_by_term.items()
        if (partners := segment.pairs.get(term))
        for partner in partners.keys() & index_by_term.keys()
    }


def prefix_upper_bounds(
    posting_lists: Sequence[TermPostingList],
    pairs: Mapping[tuple[int, int], PairPostingList],
) -> np.ndarray:
    """Return an upper bound on a document's score from the first ``n`` terms, for each ``n`` starting at 0.

    A document can match either term of a pair or both, so the largest of those three maxima bounds the pair.
    Each term is used in at most one pair. Pairs are chosen greedily by how much they tighten the bound.
    """
    increments = [postings.max_impact for postings in posting_lists]
    savings = {
        (a, b): increments[a]
        + increments[b]
        - max(increments[a], increments[b], pair.max_impact)
        for (a, b), pair in pairs.items()
    }
    matched: set[int] = set()
    for indices in sorted(savings, key=lambda indices: (-savings[indices], indices)):
        if matched.isdisjoint(indices):
            matched.update(indices)
            increments[max(indices)] -= savings[indices]
    return np.cumsum([0, *increments])


class TopKCollector:
    """Tracks a query's top ``limit`` documents across segments, ordered by descending score and then ascending id."""

    def __init__(self, limit: int):
        self.limit = limit
        self.doc_ids = self.scores = np.zeros(0, np.int64)
        self.postings_read = 0

    def search(
        self, posting_lists: Sequence[TermPostingList], segment: Segment
    ) -> None:
        """Search a segment and update the top hits. The query's ``posting_lists`` must be in ascending weight order."""
        pairs = get_pair_postings(posting_lists, segment)
        upper_bounds = prefix_upper_bounds(posting_lists, pairs)
        # A document that ties the threshold can still win the tie-break on id.
        threshold = (
            self.scores[-1]
            if len(self.scores) == self.limit
            else self._first_threshold(posting_lists, pairs)
        )
        n_nonessential = int(upper_bounds.searchsorted(threshold)) - 1
        if n_nonessential == len(posting_lists):
            return

        partial_scores = np.zeros(len(segment.doc_ids), np.int64)
        for postings in posting_lists[n_nonessential:]:
            partial_scores[postings.numbers] += postings.impacts()
            self.postings_read += len(postings.numbers)
        candidates = np.flatnonzero(
            partial_scores + upper_bounds[n_nonessential] >= threshold
        ).astype(NUMBER)
        scores = partial_scores[candidates]
        while n_nonessential and len(candidates):
            n_nonessential -= 1
            scores += self._probe(posting_lists[n_nonessential], candidates)
            is_competitive = scores + upper_bounds[n_nonessential] >= threshold
            candidates = candidates[is_competitive]
            scores = scores[is_competitive]
        self._keep(segment.doc_ids[candidates], scores)

    def _first_threshold(
        self,
        posting_lists: Sequence[TermPostingList],
        pairs: Mapping[tuple[int, int], PairPostingList],
    ) -> int:
        """Return a score reached by ``limit`` top documents of the highest-impact pairs, or 1 if there are too few."""
        top_docs_per_pair = [
            pair.numbers[: self.limit]
            for pair in sorted(pairs.values(), key=lambda pair: -pair.max_impact)
        ]
        candidates = np.unique(
            np.concatenate([np.zeros(0, NUMBER), *top_docs_per_pair])[
                : _TRIES_PER_HIT * self.limit
            ]
        )
        if len(candidates) < self.limit:
            return 1
        return int(
            np.sort(
                sum(self._probe(postings, candidates) for postings in posting_lists)
            )[-self.limit]
        )

    def _probe(self, postings: TermPostingList, doc_numbers: np.ndarray) -> np.ndarray:
        self.postings_read += len(doc_numbers)
        return postings.impacts_on(doc_numbers)

    def _keep(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        doc_ids = np.concatenate([self.doc_ids, doc_ids])
        scores = np.concatenate([self.scores, scores])
        top_indices = np.lexsort([doc_ids, -scores])[: self.limit]
        self.doc_ids, self.scores = doc_ids[top_indices], scores[top_indices]
