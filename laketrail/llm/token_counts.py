"""Token counts of documents under a SentencePiece BPE vocabulary.

Counting needs no ids, so the merges run on numbers alone: the distinct words
of a batch lie behind one another in one array, and in each round every word
merges its lowest-ranked pair at the same time.  A word is done when no pair
of its symbols can merge; the symbols that are left are its tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laketrail.llm.pieces import BLANK, NO_RANK, PieceVocabulary, vocabulary, words_of

COUNTS = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"

# Words that a Python process remembers; beyond it, it starts afresh.
REMEMBERED_WORDS = 400_000

# Characters from which a word is cut into independent parts before merging.
LONG_WORD = 32


class MergeTable:
    """Ranks and results of merges, looked up for whole arrays of pairs."""

    def __init__(self, words: PieceVocabulary):
        self.size = len(words.pieces) + 1
        keys = np.array([a * self.size + b for a, b in words.merges], dtype=np.int64)
        made = np.fromiter(words.merges.values(), dtype=np.int64, count=len(keys))
        order = np.argsort(keys)
        self.keys, self.made = keys[order], made[order]
        rank = np.full(self.size, NO_RANK)
        rank[list(words.rank)] = list(words.rank.values())
        self.ranks = rank[self.made]

    def look_up(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging the symbols ``at`` with the next of their words."""
        rank, made = np.full(len(at), NO_RANK), np.zeros(len(at), dtype=np.int64)
        following = np.minimum(at + 1, len(symbols) - 1)
        pairs = symbols[at] * self.size + symbols[following]
        place = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        found = np.flatnonzero((self.keys[place] == pairs) & (word[at] == word[following]) & (following > at))
        rank[found], made[found] = self.ranks[place[found]], self.made[place[found]]
        return rank, made


def _starts(word: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, word[1:] != word[:-1]]) if len(word) else np.zeros(0, dtype=np.int64)


def _apart(hit: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Of hits that overlap, the first, third, fifth ... of each run."""
    at = np.flatnonzero(hit)
    new = np.r_[True, (np.diff(at) > 1) | (word[at[1:]] != word[at[:-1]])]
    first = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
    return at[(np.arange(len(at)) - first) % 2 == 0]


def merge_all(symbols: np.ndarray, word: np.ndarray, table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """Symbols left in each word once nothing merges, and their words.

    A word merges all places of its lowest-ranked pair in one round.  If that
    would make a pair that ranks no later, the order of the places matters, and
    the word merges its leftmost place only from then on.
    """
    done_symbols, done_words = [], []
    one_by_one = np.zeros(int(word.max()) + 1 if len(word) else 0, dtype=bool)
    rank, made = table.look_up(symbols, word, np.arange(len(symbols)))
    while len(symbols):
        starts = _starts(word)
        lengths = np.diff(np.r_[starts, len(word)])
        best = np.minimum.reduceat(rank, starts)
        over = np.repeat(best == NO_RANK, lengths)
        if over.any():
            done_symbols.append(symbols[over])
            done_words.append(word[over])
            symbols, word, rank, made = symbols[~over], word[~over], rank[~over], made[~over]
            continue
        hits = _apart(rank == np.repeat(best, lengths), word)
        leftmost = np.r_[True, word[hits[1:]] != word[hits[:-1]]]
        hits = hits[leftmost | ~one_by_one[word[hits]]]
        merged = symbols.copy()
        merged[hits] = made[hits]
        stays = np.ones(len(symbols), dtype=bool)
        stays[hits + 1] = False
        new_symbols, new_word = merged[stays], word[stays]
        new_rank, new_made = rank[stays], made[stays]
        at = hits - np.arange(len(hits))
        at = np.concatenate([at, at[at > 0] - 1])
        new_rank[at], new_made[at] = table.look_up(new_symbols, new_word, at)
        early = np.minimum.reduceat(new_rank, _starts(new_word)) <= best
        several = np.bincount(np.searchsorted(starts, hits, side="right") - 1, minlength=len(starts)) > 1
        if (early & several).any():
            one_by_one[word[starts[early & several]]] = True
            continue
        symbols, word, rank, made = new_symbols, new_word, new_rank, new_made
    if not done_symbols:
        return symbols, word
    return np.concatenate(done_symbols), np.concatenate(done_words)


class TokenCounter:
    """Counts the tokens of texts; remembers the counts of words."""

    def __init__(self, path: str):
        self.words = vocabulary(path)
        self.table = MergeTable(self.words)
        self.blank = self.words.id_of[BLANK]
        self.known: dict[str, int] = {}
        self.lone: dict[str, bool] = {}

    def _learn(self, new: list[str]) -> None:
        short = [w for w in new if len(w) < LONG_WORD]
        long = {w: self.words.parts(BLANK + w) for w in new if len(w) >= LONG_WORD}
        strings = [BLANK + w for w in short] + [p for parts in long.values() for p in parts]
        counts = self._tokens_of(strings)
        self.known.update(zip(short, counts, strict=False))
        at = len(short)
        for w, parts in long.items():
            self.known[w] = sum(counts[at : at + len(parts)])
            at += len(parts)

    def _tokens_of(self, strings: list[str]) -> list[int]:
        """Tokens of strings of which none needs its neighbours."""
        word = np.repeat(np.arange(len(strings)), np.fromiter(map(len, strings), dtype=np.int64, count=len(strings)))
        points = np.frombuffer("".join(strings).encode("utf-32-le"), dtype=np.uint32)
        distinct = np.flatnonzero(np.bincount(points))
        unknown = self.table.size - 1
        symbol = np.full(int(distinct[-1]) + 1, unknown, dtype=np.int64)
        extra = np.zeros(len(symbol), dtype=np.int64)
        for c in distinct.tolist():
            symbol[c] = self.words.id_of.get(chr(c), unknown)
            extra[c] = len(chr(c).encode()) - 1 if symbol[c] == unknown else 0
        _, left = merge_all(symbol[points], word, self.table)
        # An unknown character never merges and stands for its bytes.
        fallback = np.bincount(word, weights=extra[points], minlength=len(strings)).astype(np.int64)
        return (np.bincount(left, minlength=len(strings)) + fallback).tolist()

    def _keeps_blank(self, word: str) -> bool:
        """Whether the blank before ``word`` stays a token of its own."""
        if word not in self.lone:
            part = self.words.parts(BLANK + word)[0]
            symbols = np.array([self.words.id_of.get(c, self.table.size - 1) for c in part], dtype=np.int64)
            left = merge_all(symbols, np.zeros(len(part), dtype=np.int64), self.table)[0]
            self.lone[word] = bool(left[0] == self.blank)
        return self.lone[word]

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; a missing text counts as empty."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
            self.lone.clear()
        split = [words_of(t) for t in texts]
        new = set().union(*split) - self.known.keys() - {""}
        if new:
            self._learn(list(new))
        self.known[""] = 1
        look_up = self.known.__getitem__
        return [sum(map(look_up, w)) if "" not in w else self._with_blanks(w) for w in split]

    def _with_blanks(self, words: list[str]) -> int:
        total = run = 0
        for w in words:
            if w:
                lone = run > 0 and self._keeps_blank(w)
                total += self.known[w] - lone + len(self.words.blanks(run + lone))
                run = 0
            else:
                run += 1
        return total + len(self.words.blanks(run))


@lru_cache(maxsize=4)
def counter(path: str) -> TokenCounter:
    """The counter of ``path``, made once in each Python process."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, path: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it has over ``limit`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored whatever
    their names.  There is one row for each input row, repeated rows and rows
    without a ``doc_id`` included.  A null text counts as empty: 0 bytes,
    0 tokens.  ``path`` is the SentencePiece model, readable on every executor.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                n = pa.array(counter(path).count(part["text"].to_pylist()), pa.int64())
                over = pa.array([x > limit for x in n.to_pylist()], pa.bool_())
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["n_bytes"], n, over], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select(F.col("doc_id").cast("long"), size.alias("n_bytes"), "text").mapInArrow(count, COUNTS)
