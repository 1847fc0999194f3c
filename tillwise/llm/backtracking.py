"""Linear-time byte-pair encoding (BPE) of a single word, without replaying the merges.

A token sequence matches standard BPE output if and only if every adjacent pair is *compatible*:
encoding their concatenated text yields the same two tokens. Only one tokenization of a word has
this property, so a longest-match-first backtracking search can stop at the first solution.
"""

from collections.abc import Iterable, Mapping

import ahocorasick

MAX_CACHED_PAIRS = 400_000


class BacktrackingEncoder:
    """BPE encoder built from an alphabet of ``symbols`` (character to ID) and ranked ``merges``.

    Each merge is (left ID, right ID, merged ID). Internally, tokens are identified by their rank
    in creation order, so a lower rank means an earlier merge.
    """

    def __init__(
        self, symbols: Mapping[str, int], merges: Iterable[tuple[int, int, int]]
    ):
        token_texts = list(symbols)
        self._ids = list(symbols.values())
        self._halves: list[tuple[int, int] | None] = [None] * len(symbols)
        self._merged: dict[tuple[int, int], int] = {}
        rank_by_id = {token_id: rank for rank, token_id in enumerate(self._ids)}
        seen_ids = set(rank_by_id)
        for left_id, right_id, merged_id in merges:
            if not seen_ids.issuperset((left_id, right_id)):
                raise ValueError(
                    "A merge must come after those that make its two tokens."
                )
            seen_ids.add(merged_id)
            pair = rank_by_id.get(left_id), rank_by_id.get(right_id)
            # Skip unreachable merges, whose two tokens can never be adjacent.
            if None not in pair and self._stay_apart(*pair):
                rank_by_id[merged_id] = self._merged[pair] = len(token_texts)
                token_texts.append(token_texts[pair[0]] + token_texts[pair[1]])
                self._ids.append(merged_id)
                self._halves.append(pair)

        self._lengths = [len(token_text) for token_text in token_texts]
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        # Trie nodes scan their edges in insertion order, so add the most likely tokens first.
        for rank in [*range(len(symbols), len(token_texts)), *range(len(symbols))]:
            self._automaton.add_word(token_texts[rank], rank)
        self._automaton.make_automaton()
        self._next_shorter = [
            self._longest_proper_prefix(token_text) for token_text in token_texts
        ]
        self._compatible: dict[int, bool] = {}

    def encode(self, word: str) -> list[int]:
        """Return the token IDs for ``word``, which must contain only symbols from the alphabet."""
        lengths = self._lengths
        next_shorter = self._next_shorter
        pair_cache = self._compatible
        if len(pair_cache) > MAX_CACHED_PAIRS:
            pair_cache.clear()
        # Matches are ordered by end position, so the last match for each start is the longest.
        longest_match = [-1] * len(word)
        for last_idx, token in self._automaton.iter(word):
            longest_match[last_idx + 1 - lengths[token]] = token

        dead_end = bytearray(len(word) + 1)
        tokens: list[int] = []
        position, token = 0, longest_match[0]
        while True:
            if token < 0:
                # Each prefix has a unique tokenization, so a failed position never needs a retry.
                dead_end[position] = True
                token = tokens.pop()
                position -= lengths[token]
            elif not dead_end[end := position + lengths[token]]:
                is_compatible = not tokens or pair_cache.get(
                    pair_key := tokens[-1] << 32 | token
                )
                if is_compatible is None:
                    is_compatible = pair_cache[pair_key] = self._stay_apart(
                        tokens[-1], token
                    )
                if is_compatible:
                    tokens.append(token)
                    if end == len(word):
                        return [self._ids[rank] for rank in tokens]
                    position, token = end, longest_match[end]
                    continue
            token = next_shorter[token]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return True if no merge crosses the boundary between two tokens before both are formed.

        Undoes their merges in reverse rank order. At each step, the two subtokens at the boundary
        must not have a merge that precedes the one that consumes either of them.
        """
        rank_limit = len(self._ids)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if self._halves[max(left, right)] is None:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                # Equal-rank merges apply left to right, so the cross-boundary merge wins a tie.
                rank_limit = right + 1
                right = self._halves[right][0]
        return False

    def _longest_proper_prefix(self, token_text: str) -> int:
        prefix_ranks = (
            self._automaton.get(token_text[:end], -1)
            for end in range(len(token_text) - 1, 0, -1)
        )
        return next((rank for rank in prefix_ranks if rank >= 0), -1)
