"""The vocabulary of a SentencePiece BPE model, as the token counter and the
encoder need it: pieces, merge ranks, byte fallback and runs of blanks.

SentencePiece writes a blank as ``▁``, puts one before the text and then
merges neighbouring pieces, best score first and leftmost first among equals.
No piece holds a ``▁`` behind another character, so every word with its blank
is encoded by itself.  Pieces made of blanks alone share the lowest score:
they are merged after all others, within a run of blanks that is left over.
"""

from __future__ import annotations

import os
from functools import cached_property, lru_cache

import numpy as np

BLANK = "▁"
NO_RANK = np.iinfo(np.int64).max


class PieceVocabulary:
    """Pieces of the model in ``path``: ids, ranks (0 merges first), bytes."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces = [model.id_to_piece(i) for i in range(len(model))]
        self.byte_ids = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if model.is_byte(i)}
        self.byte_of = {i: b for b, i in self.byte_ids.items()}
        special = {i for i in range(len(model)) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self.silent = {i for i in range(len(model)) if model.is_control(i)}
        self.id_of = {p: i for i, p in enumerate(self.pieces) if i not in special}
        by_score = sorted(self.id_of.values(), key=lambda i: -model.get_score(i))
        self.rank = {i: r for r, i in enumerate(by_score)}
        self.blank_runs = {len(p): i for p, i in self.id_of.items() if not p.strip(BLANK)}
        if any(BLANK in p.lstrip(BLANK) for p in self.id_of):
            raise ValueError("the model has pieces that reach over a blank; words can't be encoded one by one")

    @cached_property
    def merges(self) -> dict[tuple[int, int], int]:
        """Every pair of pieces whose concatenation is a piece (runs of blanks aside)."""
        found = {}
        for piece, i in self.id_of.items():
            if not piece.strip(BLANK):
                continue
            for cut in range(1, len(piece)):
                left, right = self.id_of.get(piece[:cut]), self.id_of.get(piece[cut:])
                if left is not None and right is not None:
                    found[left, right] = i
        return found

    @cached_property
    def neighbours(self) -> frozenset[str]:
        """Pairs of characters that stand side by side in some piece; between
        any other two characters a word can be cut without changing its pieces."""
        return frozenset(p[k : k + 2] for p in self.id_of for k in range(len(p) - 1))

    def parts(self, word: str) -> list[str]:
        """``word`` cut wherever no piece can reach across."""
        cuts = [k for k in range(1, len(word)) if word[k - 1 : k + 1] not in self.neighbours]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)], strict=True)]

    @lru_cache(maxsize=4096)
    def blanks(self, n: int) -> tuple[int, ...]:
        """Ids of a run of ``n`` blanks: leftmost pairs merge first."""
        lengths: list[int] = []
        for _ in range(n):
            lengths.append(1)
            while len(lengths) > 1 and lengths[-2] + lengths[-1] in self.blank_runs:
                last = lengths.pop()
                lengths[-1] += last
        return tuple(self.blank_runs[k] for k in lengths)


@lru_cache(maxsize=4)
def vocabulary(path: str) -> PieceVocabulary:
    """The vocabulary of ``path``, read once in each Python process."""
    return PieceVocabulary(path)


def model_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder`` (default: the folder in TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def words_of(text: str | None) -> list[str]:
    """The words of a text between single blanks; ``n`` blanks in a row leave
    ``n - 1`` empty words.  No text and the empty text have no words."""
    return text.replace(BLANK, " ").split(" ") if text else []
