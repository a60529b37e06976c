"""Grouping of spelling variants: words one letter apart, and their usual form.

A neighbour of a word is one of the texts that a single edit makes of it, if
that text is itself a word.  All words are put into Bloom filters, one for each
length, which every task gets.  Edits that a filter refuses are no words; only
the others travel, to be looked up among the words themselves.

Of two words one letter apart, the longer one reaches the other by losing a
letter, and of two words of one length, one reaches the other by a smaller
letter.  So no edit inserts a letter or makes one larger, and each pair is met
once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laketrail.llm.storage import written

# Letters of words: those of ASCII, made lower-case, and the Latin-1 ones as written.
WORD = "[A-Za-zÀ-ÿ]+"
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], dtype=np.uint64)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Filters: blocks of 256 bits, and bits for each word.  Words of LENGTHS letters
# or more share the last filter; having more and longer edits, they get more bits.
BLOCK_BITS = 256
WORD_BITS, LONG_WORD_BITS = 16, 64
LENGTHS = 64
# All filters together stay within this size, whatever the number of words.
# More words then only mean more edits that are looked up in vain.
FILTER_BYTES = 32 << 20

BASE = 0x9E3779B97F4A7C15
INVERSE = np.uint64(pow(BASE, -1, 2**64))
CHUNK = 1 << 22


class _Spelt:
    """The letters of many words one after the other, with hashes of the words."""

    def __init__(self, words: list[str]):
        self.lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        self.letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
        self.word = np.repeat(np.arange(len(words)), self.lengths)
        starts = np.cumsum(self.lengths) - self.lengths
        self.place = np.arange(len(self.letters)) - starts[self.word]
        powers = np.cumprod(np.r_[np.uint64(1), np.full(int(self.lengths.max(initial=0)), BASE, dtype=np.uint64)])
        self.power = powers[self.place]
        self.terms = self.letters * self.power
        sums = np.r_[np.uint64(0), np.cumsum(self.terms)]
        self.before = sums[:-1] - sums[starts][self.word]
        self.hashes = sums[starts + self.lengths] - sums[starts]


class _Filters:
    """Where each word's bits lie: a block chosen by its hash among those of
    its length, and two bits in each of the block's four numbers."""

    def __init__(self, words_by_length: dict[int, int]):
        bits = np.array([words_by_length.get(k, 0) * (LONG_WORD_BITS if k == LENGTHS else WORD_BITS) for k in range(LENGTHS + 1)], dtype=np.float64)
        room = min(1.0, FILTER_BYTES * 8 / max(bits.sum(), 1))
        self.blocks = np.maximum(np.ceil(bits * room / BLOCK_BITS), 1).astype(np.uint64)
        self.starts = np.cumsum(self.blocks) - self.blocks
        self.numbers = np.zeros((int(self.blocks.sum()), 4), dtype=np.uint64)

    def block(self, mixed: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        shard = np.minimum(lengths, LENGTHS)
        return (self.starts[shard] + (mixed >> np.uint64(40)) % self.blocks[shard]).astype(np.int64)

    def passed(self, hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Places of the hashes that may belong to words."""
        mixed = _mix(hashes)
        block, places = self.block(mixed, lengths), np.arange(len(hashes))
        for k in range(4):
            bits = _bits(mixed, k)
            fits = self.numbers[block, k] & bits == bits
            mixed, block, places = mixed[fits], block[fits], places[fits]
        return places


def _mix(hashes: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


def _bits(mixed: np.ndarray, k: int) -> np.ndarray:
    one, low, high = np.uint64(1), mixed >> np.uint64(10 * k), mixed >> np.uint64(10 * k + 5)
    return one << (low & np.uint64(31)) | one << (np.uint64(32) + (high & np.uint64(31)))


def _word_bits(batches: Iterator[pa.RecordBatch], filters: _Filters) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spelt = _Spelt(batch["word"].to_pylist())
        mixed = _mix(spelt.hashes)
        numbers = [pa.array(_bits(mixed, k).view(np.int64)) for k in range(4)]
        yield pa.RecordBatch.from_arrays([pa.array(filters.block(mixed, spelt.lengths)), *numbers], ["block", "b0", "b1", "b2", "b3"])


def _filters(words: DataFrame) -> _Filters:
    """Filters that hold all ``words``; bits are joined before they get here."""
    lengths = words.groupBy(F.least(F.length("word"), F.lit(LENGTHS)).alias("length")).count().collect()
    filters = _Filters({r["length"]: r["count"] for r in lengths})
    numbers = ["b0", "b1", "b2", "b3"]
    empty = filters
    bits = words.select("word").mapInArrow(lambda b: _word_bits(b, empty), "block long, b0 long, b1 long, b2 long, b3 long")
    table = bits.groupBy("block").agg(*(F.bit_or(c).alias(c) for c in numbers)).toArrow()
    full = _Filters({r["length"]: r["count"] for r in lengths})
    full.numbers[table["block"].to_numpy()] = np.stack([table[c].to_numpy().view(np.uint64) for c in numbers], axis=1)
    return full


def _edits(words: list[str], filters: _Filters) -> Iterator[tuple[int, str]]:
    """Edits of each word that may be words: its place in ``words``, and the text."""
    spelt = _Spelt(words)
    lengths = spelt.lengths[spelt.word]
    # Losing any of several equal letters in a row gives the same text.
    last = np.r_[spelt.letters[1:] != spelt.letters[:-1], True] | (spelt.place == lengths - 1)
    lost = np.flatnonzero(last)
    shorter = spelt.before + (spelt.hashes[spelt.word] - spelt.before - spelt.terms) * INVERSE
    for at in lost[filters.passed(shorter[lost], lengths[lost] - 1)]:
        word, place = words[spelt.word[at]], spelt.place[at]
        yield spelt.word[at], word[:place] + word[place + 1 :]
    for letter in LETTERS:
        larger = np.flatnonzero(spelt.letters > letter)
        changed = spelt.hashes[spelt.word[larger]] + (letter - spelt.letters[larger]) * spelt.power[larger]
        for at in larger[filters.passed(changed, lengths[larger])]:
            word, place = words[spelt.word[at]], spelt.place[at]
            yield spelt.word[at], word[:place] + chr(letter) + word[place + 1 :]


def _probe(batches: Iterator[pa.RecordBatch], filters) -> Iterator[pa.RecordBatch]:
    names = ["word", "n", "near"]
    for batch in batches:
        words, counts = batch["word"].to_pylist(), batch["n"].to_pylist()
        found, size = [], 0
        for k, near in _edits(words, filters.value):
            found.append((words[k], counts[k], near))
            size += len(near)
            if size > CHUNK:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found, strict=True))), names)
                found, size = [], 0
        if found:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found, strict=True))), names)


def words_in(docs: DataFrame, min_length: int = 5) -> DataFrame:
    """Every word of every text: ``docs`` without ``text`` and with ``word``.

    Words are runs of letters, of ``min_length`` or more, with A-Z made
    lower-case.  Null, empty and letterless texts have none.
    """
    others = [c for c in docs.columns if c.lower() not in ("text", "word")]
    runs = docs.select(*others, F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word")).where(F.length("word") >= min_length)
    ascii_only = F.length("word") == F.octet_length("word")
    return runs.withColumn("word", F.when(ascii_only, F.lower("word")).otherwise(F.translate("word", UPPER, LOWER)))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to.  A form is at least twice as
    frequent as its word, so paths are short, and each round halves them."""
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = written(roots.join(further, "root", "left"), "roots")
        if moved.where("further IS NOT NULL").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Words with their neighbours' number and their usual form.

    ``words`` holds every occurrence in a column ``word``, as ``words_in``
    gives them; other columns are ignored whatever their names.  Words count
    that have ``min_length`` letters and ``min_count`` occurrences or more.  Two
    are neighbours if one inserted, deleted or replaced letter makes one of the
    other.  A word's ``form`` is its most frequent neighbour (of equals the
    first in code-point order), if that is at least twice as frequent as the
    word; else null.

    Returns ``word``, ``form``, ``root`` (the last word that forms lead to, the
    word itself if it has none), ``n`` (occurrences), ``n_near`` (neighbours)
    and ``form_n``.  Null words don't count, repeated rows count each time, and
    an empty table gives an empty result.
    """
    counts = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    words = written(counts.where(F.col("n") >= min_count), "words")
    filters = words.sparkSession.sparkContext.broadcast(_filters(words))
    maybe = words.mapInArrow(lambda batches: _probe(batches, filters), "word string, n long, near string")
    met = written(maybe.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near"), "neighbours")
    both = met.select("word", "n", "near", "near_n").union(met.select("near", "near_n", "word", "n"))
    usual = both.groupBy("word", "n").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("top"))
    is_form = -F.col("top.less") >= 2 * F.col("n")
    near = written(usual.select("word", "n_near", F.when(is_form, F.col("top.near")).alias("form"), F.when(is_form, -F.col("top.less")).alias("form_n")), "forms")
    known = words.join(near, "word", "left").join(_roots(near.where("form IS NOT NULL")), "word", "left")
    return known.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
