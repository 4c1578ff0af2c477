"""Byte-pair encoding in linear time, without replaying the merges (van Antwerpen and Neubeck, 2024).

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible: encoding
the pair's concatenated text yields the same two tokens. Each prefix of a text therefore has exactly one such
sequence. The encoder tries the longest matching token, and backtracks to shorter ones when no compatible token
can follow. Each position is reachable by only one path, so none is visited twice.
"""

from collections.abc import Mapping, Sequence

import ahocorasick

_NONE = -1
_MAX_CACHED_PAIRS = 1 << 18


class BacktrackingEncoder:
    """BPE encoder for strings of single-character symbols.

    `alphabet` maps each symbol to its token id. `merges` lists (left, right, merged) ids in rank order; each must
    create a new token from previously defined ones, as merges produced by a BPE trainer do.
    """

    def __init__(
        self, alphabet: Mapping[str, int], merges: Sequence[tuple[int, int, int]]
    ):
        self._size = 1 + max([*alphabet.values(), *(merged for _, _, merged in merges)])
        self._born, self._left, self._right, self._shorter, self._length = (
            [_NONE] * self._size for _ in range(5)
        )
        self._pair_ranks: dict[int, int] = {}
        self._compatibility: dict[int, bool] = {}

        token_texts = {token: symbol for symbol, token in alphabet.items()}
        defined_tokens = set(token_texts)
        for rank, (left, right, merged) in enumerate(merges):
            if merged in defined_tokens or not defined_tokens.issuperset((left, right)):
                raise ValueError(
                    f"Merge {rank} doesn't make a new token out of earlier ones"
                )
            defined_tokens.add(merged)
            # Skip unreachable tokens: if earlier merges never leave this pair adjacent, the merge never applies.
            if (
                left in token_texts
                and right in token_texts
                and self._stay_apart(left, right)
            ):
                token_texts[merged] = token_texts[left] + token_texts[right]
                self._born[merged], self._left[merged], self._right[merged] = (
                    rank,
                    left,
                    right,
                )
                self._pair_ranks[left * self._size + right] = rank

        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, text in token_texts.items():
            self._automaton.add_word(text, token)
        for token, text in token_texts.items():
            prefixes = (
                self._automaton.get(text[:end], _NONE)
                for end in range(len(text) - 1, 0, -1)
            )
            self._shorter[token] = next(
                (prefix for prefix in prefixes if prefix != _NONE), _NONE
            )
            self._length[token] = len(text)
        self._automaton.make_automaton()

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge across the token boundary takes priority, undoing merges in reverse rank order."""
        token_ranks = self._born
        pair_ranks = self._pair_ranks
        vocab_size = self._size
        rank_limit = vocab_size
        while pair_ranks.get(left * vocab_size + right, vocab_size) >= rank_limit:
            if token_ranks[left] > token_ranks[right]:
                rank_limit = token_ranks[left]
                left = self._right[left]
            elif token_ranks[right] != _NONE:
                # Rank ties go to the leftmost merge, which here is the one across the boundary.
                rank_limit = token_ranks[right] + 1
                right = self._left[right]
            else:
                return True
        return False

    def compatible(self, left: int, right: int) -> bool:
        """Return whether `right` may follow `left`. Results are memoised in a bounded cache."""
        pair_key = left * self._size + right
        is_compatible = self._compatibility.get(pair_key)
        if is_compatible is None:
            is_compatible = self._stay_apart(left, right)
            if len(self._compatibility) < _MAX_CACHED_PAIRS:
                self._compatibility[pair_key] = is_compatible
        return is_compatible

    def encode(self, symbols: str) -> list[int]:
        """Return the token ids that applying the merges in rank order would produce."""
        token_lengths = self._length
        longest_prefix = self._shorter
        compatible = self.compatible
        end = len(symbols)
        longest_match = [_NONE] * (end + 1)
        for match_end, token in self._automaton.iter(symbols):
            longest_match[match_end + 1 - token_lengths[token]] = token

        tokens, pos, token = [], 0, longest_match[0]
        while pos < end:
            if token == _NONE:
                token = tokens.pop()
                pos = pos - token_lengths[token]
                token = longest_prefix[token]
            elif not pos or compatible(tokens[-1], token):
                tokens.append(token)
                pos += token_lengths[token]
                token = longest_match[pos]
            else:
                token = longest_prefix[token]
        return tokens
