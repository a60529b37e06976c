"""SentencePiece BPE encoding and decoding by a table over prefixes.

Of all pieces that end where a prefix of a word ends, exactly one is the last
token of that prefix's encoding.  An automaton over the pieces finds the
candidates; a candidate is the right one if it may stand behind the last token
of the shorter prefix before it.  Reading the table backwards from the end of
the word gives its ids.

Whether ``right`` may stand behind ``left`` follows from how the two are
merged: both grow from single characters towards each other, and they stay
apart if no pair across the border would have merged first.
"""

from __future__ import annotations

import contextlib
import hashlib
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laketrail.llm.pieces import BLANK, NO_RANK, vocabulary, words_of

DIGESTS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
ENCODED = "doc_id long, ids array<int>, decoded string"

# Words that a Python process remembers; beyond it, it starts afresh.
REMEMBERED_WORDS = 400_000


class PieceCodec:
    """Encodes texts to ids and ids to text, as the model in ``path`` does."""

    def __init__(self, path: str):
        self.words = vocabulary(path)
        self.merges, self.rank = self.words.merges, self.words.rank
        self.first_edge: dict[int, list[tuple[int, int, int]]] = {}
        self.last_edge: dict[int, list[tuple[int, int, int]]] = {}
        self.made_at: dict[int, int] = {}
        self.fits: dict[int, bool] = {}
        self.automaton = ahocorasick.Automaton()
        for piece, i in sorted(self.words.id_of.items(), key=lambda x: len(x[0])):
            if len(piece) == 1 or piece.strip(BLANK) and self._grow(piece, i):
                if len(piece) == 1:
                    self.made_at[i] = -1
                    self.first_edge[i] = self.last_edge[i] = [(i, -1, NO_RANK)]
                self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.sizes = [len(p) for p in self.words.pieces]
        self.letters = frozenset(p for p in self.words.id_of if len(p) == 1)
        self.unknown = re.compile(f"([^{re.escape(''.join(sorted(self.letters)))}]+)")
        bare = self.words.byte_of.keys() | self.words.silent
        self.shown = {i: p.replace(BLANK, " ") for i, p in enumerate(self.words.pieces) if i not in bare}
        self.listed = [str(i) for i in range(len(self.words.pieces))]
        self.known: dict[str, tuple[int, str, str]] = {}

    def _grow(self, piece: str, i: int) -> bool:
        """Find the two tokens that merge into ``piece``; False if the piece's
        own text is encoded otherwise, so that it never occurs."""
        for cut in range(1, len(piece)):
            left, right = self.words.id_of.get(piece[:cut]), self.words.id_of.get(piece[cut:])
            if left in self.made_at and right in self.made_at and self._apart(left, right, self.rank[i]):
                at = max(self.rank[i], self.made_at[left], self.made_at[right])
                self.made_at[i] = at
                self.first_edge[i] = [*self.first_edge[left][:-1], (*self.first_edge[left][-1][:2], at), (i, at, NO_RANK)]
                self.last_edge[i] = [*self.last_edge[right][:-1], (*self.last_edge[right][-1][:2], at), (i, at, NO_RANK)]
                return True
        return False

    def _apart(self, left: int, right: int, until: int = NO_RANK) -> bool:
        """Whether no pair across the border merges before ``until``.

        An edge lists the tokens that touch the border, each with the rank at
        which it is made and the rank at which it is merged away.
        """
        a, b = self.last_edge[left], self.first_edge[right]
        i = j = 0
        while True:
            (x, made_x, gone_x), (y, made_y, gone_y) = a[i], b[j]
            both = self.merges.get((x, y))
            if both is not None:
                at = max(self.rank[both], made_x, made_y)
                if at < until and at < gone_x and at <= gone_y:
                    return False
            if gone_x == gone_y == NO_RANK:
                return True
            if gone_x <= gone_y:
                i += 1
            else:
                j += 1

    def _part_ids(self, part: str) -> list[int]:
        """Ids of a string that needs no neighbours."""
        last = [-1] * len(part)
        sizes, fits, width = self.sizes, self.fits, len(self.words.pieces)
        for end, token in self.automaton.iter(part):
            if last[end] >= 0:
                continue
            before = end - sizes[token]
            if before < 0:
                last[end] = token
                continue
            left = last[before]
            if left < 0:
                continue
            pair = left * width + token
            fit = fits.get(pair)
            if fit is None:
                fit = fits[pair] = self._apart(left, token)
            if fit:
                last[end] = token
        ids: list[int] = []
        at = len(part) - 1
        while at >= 0:
            ids.append(last[at])
            at -= sizes[last[at]]
        ids.reverse()
        return ids

    def word_ids(self, word: str) -> list[int]:
        """Ids of a word that starts with its blank."""
        if self.letters.issuperset(word):
            return self._part_ids(word)
        ids: list[int] = []
        for part in self.unknown.split(word):
            if part in self.words.id_of or self.letters.issuperset(part):
                ids += self._part_ids(part)
            else:
                ids += [self.words.byte_ids[b] for b in part.encode()]
        return ids

    def encode(self, text: str | None) -> list[int]:
        """Ids of a text; none for no text."""
        ids: list[int] = []
        run = 0
        for word in words_of(text):
            if not word:
                run += 1
                continue
            new = self.word_ids(BLANK + word)
            if run:
                lone = new[0] == self.words.id_of[BLANK]
                ids += self.words.blanks(run + lone)
                new = new[lone:]
                run = 0
            ids += new
        return ids + list(self.words.blanks(run))

    def decode(self, ids: Sequence[int]) -> str:
        """The text of ids: bytes are joined to characters, and the blank that
        encoding puts before a text is taken away."""
        return self._surface(ids).removeprefix(" ")

    def _surface(self, ids: Sequence[int]) -> str:
        with contextlib.suppress(KeyError):  # bytes or control ids are among them
            return "".join(map(self.shown.__getitem__, ids))
        out: list[bytes] = []
        for i in ids:
            if i in self.words.byte_of:
                out.append(bytes([self.words.byte_of[i]]))
            elif i not in self.words.silent:
                out.append(self.shown[i].encode())
        return b"".join(out).decode("utf-8", "replace")

    def digest(self, text: str | None) -> tuple[int, str, str]:
        """Number of ids, SHA-256 of the ids joined by commas, SHA-256 of the
        text that they decode to.  Each word is encoded and decoded once."""
        words = words_of(text)
        if "" in words:
            ids = self.encode(text)
            listed, decoded = ",".join(map(str, ids)), self.decode(ids)
            return len(ids), _sha(listed), _sha(decoded)
        known = self.known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for word in set(words).difference(known):
            ids = self.word_ids(BLANK + word)
            known[word] = len(ids), ",".join(map(self.listed.__getitem__, ids)), self._surface(ids)
        if not words:
            return 0, _sha(""), _sha("")
        n, listed, decoded = zip(*map(known.__getitem__, words), strict=True)
        return sum(n), _sha(",".join(listed)), _sha("".join(decoded).removeprefix(" "))


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@lru_cache(maxsize=4)
def codec(path: str) -> PieceCodec:
    """The codec of ``path``, made once in each Python process."""
    return PieceCodec(path)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """Ids of every document and the text that they decode to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored whatever
    their names.  There is one row for each input row, repeated rows and rows
    without a ``doc_id`` included.  A null text counts as empty: no ids, and
    the empty text back.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_id, texts in _slices(batches):
            ids = [codec(path).encode(t) for t in texts]
            decoded = [codec(path).decode(i) for i in ids]
            yield pa.RecordBatch.from_arrays([doc_id, pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, ENCODED)


def encoding_digests(docs: DataFrame, path: str) -> DataFrame:
    """Number and digest of every document's ids, and digest of the decoded text.

    Takes the same rows as :func:`encode_documents`, but returns digests in
    place of ids and texts, for comparing encodings of a corpus cheaply.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_id, texts in _slices(batches):
            n, ids, decoded = zip(*map(codec(path).digest, texts), strict=True)
            yield pa.RecordBatch.from_arrays([doc_id, pa.array(n, pa.int64()), pa.array(ids), pa.array(decoded)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(digest, DIGESTS)


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """Small runs of rows, so that few long texts are Python objects at once."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            part = batch.slice(start, rows)
            yield part["doc_id"], part["text"].to_pylist()
