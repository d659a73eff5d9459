"""Batch Viterbi segmentation that reuses computation across words with a common prefix.

Iterating over sorted words is a depth-first traversal of their trie. A stack holds the forward score and best path
for each node from the root down, so only the nodes past the prefix shared with the previous word are computed.

In a unigram model, a path's score is the sum of its piece scores. In a BPE model, scores only rank merges, so the
highest-scoring path can differ from the merge result. The BPE lattice therefore constrains transitions: one piece
may follow another only if applying BPE to their concatenation yields those same two pieces. Exactly one path to each
node satisfies this, and it is the BPE encoding (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

from tallyhouse.llm.piece_model import PieceModel

UNKNOWN_PENALTY = 10
MAX_CACHED_TRANSITIONS = 1 << 17


class PrefixViterbi:
    def __init__(self, model: PieceModel):
        self._model = model
        self._unknown_score = min(model.scores.values(), default=0) - UNKNOWN_PENALTY
        self._endings = {
            piece[start:] for piece in model.scores for start in range(len(piece))
        }
        self._may_follow = lru_cache(MAX_CACHED_TRANSITIONS)(self._stay_apart)

    def encode_sorted(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yield the token ids of each word. Order does not affect the ids, but sorted input maximizes prefix reuse."""
        forward_scores = [0.0]
        last_pieces = [""]
        prev_word = ""
        for word in words:
            prefix_len = _common_prefix_length(word, prev_word)
            del forward_scores[prefix_len + 1 :], last_pieces[prefix_len + 1 :]
            for end in range(prefix_len + 1, len(word) + 1):
                score, piece = self._best_step(word, end, forward_scores, last_pieces)
                forward_scores.append(score)
                last_pieces.append(piece)
            yield self._trace_back(last_pieces)
            prev_word = word

    def _best_step(
        self, word: str, end: int, forward_scores: list[float], last_pieces: list[str]
    ) -> tuple[float, str]:
        """Return the score and final piece of the best path through `word[:end]`."""
        scores = self._model.scores
        is_bpe = self._model.is_bpe
        min_start = end - 1
        while min_start and word[min_start - 1 : end] in self._endings:
            min_start -= 1
        best = -math.inf, ""
        for start in range(min_start, end):
            piece = word[start:end]
            if piece in scores or start == end - 1:
                score = forward_scores[start] + scores.get(piece, self._unknown_score)
                if is_bpe:
                    if self._may_follow(last_pieces[start], piece):
                        return score, piece
                elif score > best[0]:
                    best = score, piece
        return best

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether BPE splits `left + right` into these two pieces, merging by best rank and leftmost on ties."""
        scores = self._model.scores
        symbols = list(left + right)
        while len(symbols) > 1:
            merge_scores = [
                scores.get(first + second, -math.inf)
                for first, second in zip(symbols, symbols[1:])
            ]
            best_idx = merge_scores.index(max(merge_scores))
            if merge_scores[best_idx] == -math.inf:
                break
            symbols[best_idx : best_idx + 2] = [
                symbols[best_idx] + symbols[best_idx + 1]
            ]
        return symbols == ([left, right] if left else [right])

    def _trace_back(self, last_pieces: list[str]) -> list[int]:
        """Backtrack along the best path and return its token ids.

        Out-of-vocabulary characters use byte fallback. If the model has no byte pieces, consecutive unknown
        characters collapse into a single unknown id.
        """
        model = self._model
        ids = []
        end = len(last_pieces) - 1
        while end:
            piece = last_pieces[end]
            if piece in model.ids:
                ids.append(model.ids[piece])
            elif model.byte_ids:
                ids.extend(model.byte_ids[byte] for byte in reversed(piece.encode()))
            elif ids[-1:] != [model.unknown_id]:
                ids.append(model.unknown_id)
            end -= len(piece)
        return ids[::-1]


def _common_prefix_length(left: str, right: str) -> int:
    for length, (left_char, right_char) in enumerate(zip(left, right)):
        if left_char != right_char:
            return length
    return min(len(left), len(right))
