"""Exact byte-pair encoding of one word in linear time, without replaying the merges.

A token sequence is a word's encoding if and only if every adjacent pair is compatible, meaning
that the merges would leave that pair unchanged (Berglund and van der Merwe, 2023). The encoder
greedily takes the longest token compatible with the previous one and backtracks when there is
none. Since the encoding of a prefix is unique, a position that failed once is never retried.
"""

from collections.abc import Mapping, Sequence

import ahocorasick

_NO_TOKEN = -1
_MAX_PAIRS = 1 << 19


class PairCompatibilityCache(dict[int, bool]):
    """Lazily populated cache of token pair compatibility, keyed by ``left * size + right``.

    ``merges`` lists (left, right, result) by ascending result id, so ids also give the merge order.
    """

    def __init__(self, merges: Sequence[tuple[int, int, int]], size: int) -> None:
        super().__init__()
        self.size = size
        self._merged = {left * size + right: result for left, right, result in merges}
        self._first_merged = merges[0][2] if merges else size
        self._left_parts = [_NO_TOKEN] * size
        self._right_parts = [_NO_TOKEN] * size
        for left, right, result in merges:
            self._left_parts[result], self._right_parts[result] = left, right

    def __missing__(self, pair_key: int) -> bool:
        if len(self) >= _MAX_PAIRS:
            self.clear()
        self[pair_key] = is_compatible = self.survives(
            *divmod(pair_key, self.size), self.size
        )
        return is_compatible

    def survives(self, left: int, right: int, merge_limit: int) -> bool:
        """Return whether no merge before ``merge_limit`` crosses the boundary between the tokens.

        Undoes the merges that built them, latest first, to check every pair at that boundary.
        """
        while self._merged.get(left * self.size + right, merge_limit) >= merge_limit:
            if left < self._first_merged and right < self._first_merged:
                return True
            if left > right:
                merge_limit, left = left, self._right_parts[left]
            else:
                # Ties go to the leftmost merge, which here is the one crossing the boundary.
                merge_limit = right + 1
                right = self._left_parts[right]
        return False


class BacktrackingEncoder:
    """BPE encoder for words written in the same symbols as the token strings in ``id_to_token``.

    ``end_of_word`` is a symbol that ends every word and is not itself a token, or the empty string.
    """

    def __init__(
        self,
        id_to_token: Mapping[int, str],
        merges: Sequence[tuple[int, int, int]],
        end_of_word: str,
    ) -> None:
        vocab_size = max(id_to_token) + 1
        self._pairs = PairCompatibilityCache(merges, vocab_size)
        self._word_end = end_of_word
        reachable_ids = set(id_to_token)
        for left, right, result in merges:
            if not (
                {left, right} <= reachable_ids
                and self._pairs.survives(left, right, result)
            ):
                reachable_ids.remove(result)
        token_to_id = {id_to_token[token_id]: token_id for token_id in reachable_ids}
        self._lengths = [0] * vocab_size
        self._shorter = [_NO_TOKEN] * vocab_size
        # Match reversed strings: the longest match ending at a position is then the longest token
        # starting there in the original word.
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._matcher.add_word(end_of_word, 0)
        for token, token_id in token_to_id.items():
            prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
            self._shorter[token_id] = next(
                (token_to_id[p] for p in prefixes if p in token_to_id), _NO_TOKEN
            )
            self._lengths[token_id] = len(token)
            self._matcher.add_word(token[::-1], token_id)
        self._matcher.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Return the token ids of a non-empty word. Positions count the symbols left to encode."""
        longest_match, remaining = [_NO_TOKEN], 0
        for end, token_id in self._matcher.iter(self._word_end + word[::-1]):
            if end == remaining:
                longest_match.append(token_id)
                remaining += 1
        lengths = self._lengths
        longest_prefix = self._shorter
        compatible = self._pairs
        vocab_size = self._pairs.size
        token_ids = []
        token_id = longest_match[remaining]
        failed_positions = {len(self._word_end) or _NO_TOKEN}
        while remaining:
            next_remaining = remaining - lengths[token_id]
            if next_remaining not in failed_positions and (
                not token_ids or compatible[token_ids[-1] * vocab_size + token_id]
            ):
                token_ids.append(token_id)
                remaining = next_remaining
                token_id = longest_match[next_remaining]
            elif longest_prefix[token_id] != _NO_TOKEN:
                token_id = longest_prefix[token_id]
            else:
                failed_positions.add(remaining)
                token_id = token_ids.pop()
                remaining += lengths[token_id]
        return token_ids
