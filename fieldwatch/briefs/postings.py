"""Per-task inverted index over one shard of repositories, for top-k similarity search by paper.

Uses prefix filtering (Bayardo, Ma and Srikant, 2007). Each document's terms are sorted by
descending mass (squared weight), and a pair is generated at its highest-mass shared term. All of
its shared terms then lie in the repository's suffix starting at that term. The suffix mass divided
by the repository's norm is the posting's score upper bound (`reach`). This allows three kinds of
pruning:

- a paper scans only postings whose upper bound meets its threshold, which rises as matches are
  found;
- among repositories with the same suffix, only the `k` with the smallest norms can rank in the top
  `k`, so any number of duplicates or near-duplicates contributes only `k` postings;
- a pair is pruned before scoring if the paper's own suffix mass is too low, or if the paper lacks
  too many of the repository's next terms.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldwatch.functions.ragged import iter_range_chunks
from fieldwatch.session import register_pickle_by_value

# Papers per search batch. Each paper uses one bit of an int64 bitmask.
_PAPER_BATCH_SIZE = 64
_PROBED_TERMS = 5
# Initial and maximum number of postings scanned between threshold updates. Doubles each iteration.
_FIRST_STEP, _LONGEST_STEP = 2**14, 2**16
# Relax bounds by this factor so that floating-point error cannot prune a valid pair.
_TOLERANCE_FACTOR = 1 - 1e-9

register_pickle_by_value(__name__)


class InvertedIndex:
    """Inverted index over repository rows with `doc_id`, `number`, `norm`, `terms` and `masses`."""

    def __init__(self, repos: pa.RecordBatch, k: int, min_similarity: float):
        repos = repos.sort_by("doc_id")
        self.k = k
        self.ids = repos["doc_id"]
        self.norms = repos["norm"].to_numpy()
        terms = repos["terms"].flatten()
        sizes = repos["terms"].value_lengths().to_numpy()
        encoded = terms.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.masses = repos["masses"].flatten().to_numpy()
        self.mass_of_code = np.empty(len(self.vocabulary))
        self.mass_of_code[self.codes] = self.masses
        repo_idx = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        suffix_lengths = (np.cumsum(sizes)[repo_idx] - np.arange(len(repo_idx))).astype(
            np.int32
        )

        upper_bounds = _suffix_sums(self.masses, suffix_lengths) / self.norms[repo_idx]
        offsets = np.flatnonzero(
            upper_bounds
            >= (min_similarity * _TOLERANCE_FACTOR) ** 2 * self.norms[repo_idx]
        )
        suffix_hashes = _suffix_sums(terms.to_numpy(), suffix_lengths)[offsets]
        order = np.lexsort(
            (
                repos["number"].to_numpy()[repo_idx[offsets]],
                self.norms[repo_idx[offsets]],
                suffix_hashes,
            )
        )
        offsets = offsets[order[_is_in_first_k_per_key(suffix_hashes[order], k)]]
        offsets = offsets[np.lexsort((-upper_bounds[offsets], self.codes[offsets]))]

        self.at = offsets
        self.repo = repo_idx[offsets]
        self.n_left = suffix_lengths[offsets]
        self.reach = upper_bounds[offsets]
        # Complex numbers sort lexicographically, so one binary search covers (term, upper bound).
        self.keys = self.codes[offsets] - 1j * self.reach
        self.starts = np.searchsorted(
            self.codes[offsets], np.arange(len(self.vocabulary))
        )
        self.norm, self.probes = self.norms[self.repo], []
        for lookahead in range(1, _PROBED_TERMS + 1):
            mass = self.masses.take(offsets + lookahead, mode="clip") * (
                self.n_left > lookahead
            )
            code = self.codes.take(offsets + lookahead, mode="clip")
            self.probes.append((code, mass / self.norm))

    def leaders(self, papers: pa.RecordBatch) -> pa.RecordBatch:
        """Return each paper's top `k` repositories meeting its `bar` threshold, with shared mass."""
        all_codes = (
            pc.index_in(papers["terms"].flatten(), self.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        sizes = papers["terms"].value_lengths().to_numpy()
        term_papers = np.repeat(np.arange(len(sizes)), sizes)[all_codes >= 0]
        codes = all_codes[all_codes >= 0]
        thresholds = (
            papers["bar"].to_numpy() * papers["norm"].to_numpy() * _TOLERANCE_FACTOR
        )
        bitmasks = np.zeros(len(self.vocabulary), np.int64)
        matches = []
        for batch_start in range(0, len(sizes), _PAPER_BATCH_SIZE):
            batch_slice = slice(
                *np.searchsorted(
                    term_papers, [batch_start, batch_start + _PAPER_BATCH_SIZE]
                )
            )
            batch_papers = term_papers[batch_slice] - batch_start
            batch_codes = codes[batch_slice]
            np.bitwise_or.at(bitmasks, batch_codes, 1 << batch_papers)
            paper_idx, repo_idx, shared_mass = self._search(
                batch_papers, batch_codes, thresholds[batch_start:], bitmasks
            )
            matches.append((paper_idx + batch_start, repo_idx, shared_mass))
            bitmasks[batch_codes] = 0
        paper_idx, repo_idx, shared_mass = map(np.concatenate, zip(*matches))
        ids = {
            "paper_doc_id": papers["doc_id"].take(paper_idx),
            "repo_doc_id": self.ids.take(repo_idx),
        }
        norms = {
            "paper_norm": papers["norm"].take(paper_idx),
            "repo_norm": self.norms[repo_idx],
        }
        return pa.record_batch({**ids, **norms, "shared": shared_mass})

    def _search(
        self,
        term_papers: np.ndarray,
        codes: np.ndarray,
        thresholds: np.ndarray,
        bitmasks: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up the papers' terms in descending order of mass, raising `thresholds` in place."""
        pending = np.arange(len(term_papers))
        suffix_mass = _suffix_sums(
            self.mass_of_code[codes],
            np.searchsorted(term_papers, term_papers, "right") - pending,
        )
        pending = np.argsort(
            pending - np.searchsorted(term_papers, term_papers), kind="stable"
        )
        top_matches = (term_papers[:0], self.repo[:0], self.masses[:0])
        chunk_size = _FIRST_STEP
        while len(pending):
            starts = self.starts[codes[pending]]
            term_thresholds = thresholds[term_papers[pending]]
            counts = (
                np.searchsorted(
                    self.keys, codes[pending] - 1j * term_thresholds, "right"
                )
                - starts
            )
            chunk, term_idx, posting_idx = next(
                iter_range_chunks(starts, counts, chunk_size)
            )
            candidates = np.flatnonzero(
                suffix_mass[pending][term_idx]
                >= term_thresholds[term_idx] * self.norm[posting_idx]
            )
            new_matches = self._shared(
                term_papers[pending][term_idx[candidates]],
                posting_idx[candidates],
                thresholds,
                bitmasks,
            )
            top_matches = self._best(
                *map(np.concatenate, zip(top_matches, new_matches)), thresholds
            )
            counts[chunk] = 0
            pending = pending[counts > 0]
            chunk_size = min(2 * chunk_size, _LONGEST_STEP)
        return top_matches

    def _shared(
        self,
        paper_idx: np.ndarray,
        posting_idx: np.ndarray,
        thresholds: np.ndarray,
        bitmasks: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prune pairs with the lookahead probes and return the rest with their shared suffix mass."""
        margin = self.reach[posting_idx] - thresholds[paper_idx]
        for codes, contributions in self.probes:
            margin -= contributions[posting_idx] * (
                ~bitmasks.take(codes[posting_idx]) >> paper_idx & 1
            )
            passed = np.flatnonzero(margin >= 0)
            paper_idx = paper_idx[passed]
            posting_idx = posting_idx[passed]
            margin = margin[passed]
        shared_mass = np.empty(len(posting_idx))
        for chunk, pair_idx, offsets in iter_range_chunks(
            self.at[posting_idx], self.n_left[posting_idx], _LONGEST_STEP
        ):
            paper_has_term = (
                bitmasks.take(self.codes[offsets]) >> paper_idx[pair_idx] & 1
            )
            shared_mass[chunk] = np.bincount(
                pair_idx - chunk.start, self.masses[offsets] * paper_has_term
            )
        return paper_idx, self.repo[posting_idx], shared_mass

    def _best(
        self,
        paper_idx: np.ndarray,
        repo_idx: np.ndarray,
        shared_mass: np.ndarray,
        thresholds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keep the top `k` pairs per paper and raise `thresholds` in place.

        A pair found again at a lower-mass term is deduplicated, keeping its highest score.
        """
        score = shared_mass / self.norms[repo_idx]
        selected = np.flatnonzero(score >= thresholds[paper_idx])
        selected = selected[
            np.lexsort((repo_idx[selected], -score[selected], paper_idx[selected]))
        ]
        _, unique_idx = np.unique(
            paper_idx[selected] * len(self.norms) + repo_idx[selected],
            return_index=True,
        )
        selected = selected[np.sort(unique_idx)]
        selected = selected[_is_in_first_k_per_key(paper_idx[selected], self.k)]
        kth_idx = selected[~_is_in_first_k_per_key(paper_idx[selected], self.k - 1)]
        thresholds[paper_idx[kth_idx]] = np.maximum(
            thresholds[paper_idx[kth_idx]], score[kth_idx] * _TOLERANCE_FACTOR
        )
        return paper_idx[selected], repo_idx[selected], shared_mass[selected]


def _suffix_sums(values: np.ndarray, suffix_lengths: np.ndarray) -> np.ndarray:
    """Return the sum of the `suffix_lengths[i]` values starting at each index `i`.

    Avoids a global cumulative sum, which would lose precision on small values.
    """
    sums, stride = values.copy(), 1
    while len(idx := np.flatnonzero(suffix_lengths > stride)):
        sums[idx] += sums[idx + stride]
        stride *= 2
    return sums


def _is_in_first_k_per_key(sorted_keys: np.ndarray, k: int) -> np.ndarray:
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys) < k
