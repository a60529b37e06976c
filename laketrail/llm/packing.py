"""Packing of tokenised documents into training sequences of fixed length.

Each partition packs its own pieces, longest first, each into the fullest
sequence that still has room (best fit).  Sequences that are nearly full are
done.  The others are items themselves: those of several partitions meet and
are packed again, and again, until packing them saves nothing more.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laketrail.llm.storage import written

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, bin long, place long, fill long"

# How the vocabulary's texts are split into words, and its only special token.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
LONG_BLANKS = re.compile(r"\s{10000,}")

# Items packed together in one task of a merging round.
MERGED_ITEMS = 200_000


class ByteTokenizer:
    """Byte-level BPE by a ``.tiktoken`` rank file.  Its end-of-text token,
    which has the id after the last rank, also counts where a text spells it."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        special = {END_OF_TEXT: len(ranks)}
        self.words = tiktoken.Encoding("words", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
        self.blanks = tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; none for no text."""
        if not text:
            return np.zeros(0, dtype="<u4")
        try:
            return self.words.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)
        except ValueError:  # white space too long for the pattern's look-ahead
            return np.concatenate(list(self._around_blanks(text)))

    def _around_blanks(self, text: str) -> Iterator[np.ndarray]:
        """Long white space is one word, without the last character if a word follows."""
        done = 0
        for run in LONG_BLANKS.finditer(text):
            end = run.end() if run.end() == len(text) or text.startswith(END_OF_TEXT, run.end()) else run.end() - 1
            yield self.ids(text[done : run.start()])
            yield self.blanks.encode_to_numpy(text[run.start() : end]).astype("<u4", copy=False)
            done = end
        yield self.ids(text[done:])


@lru_cache(maxsize=4)
def byte_tokenizer(path: str) -> ByteTokenizer:
    """The tokenizer of ``path``, made once in each Python process."""
    return ByteTokenizer(path)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and place of each item: longest first, each into the fullest bin
    with room for it.  ``rooms`` has a bit for each free space that a bin has."""
    bins, places = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    having: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = made = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = having[room].pop()
            if not having[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, made
            made += 1
        bins[item], places[item] = chosen, capacity - room
        if room > length:
            having[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return bins, places


def _pack_partition(batches: Iterator[pa.RecordBatch], path: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    """Pieces of a partition's documents, packed among themselves."""
    tokenizer = byte_tokenizer(path)
    found: list[tuple] = []
    end = np.array([end_id], dtype="<u4")
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            ids = np.concatenate([tokenizer.ids(text.as_py()), end])
            cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
            found += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    if not found:
        return
    doc_id, piece, start, length, crc = zip(*found, strict=True)
    bins, places = best_fit(np.array(length), capacity)
    fill = np.bincount(bins, weights=length).astype(np.int64)[bins]
    bins += TaskContext.get().partitionId() << 40
    kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "bin": pa.int64(), "place": pa.int64(), "fill": pa.int64()}
    columns = (doc_id, piece, start, length, crc, bins, places, fill)
    table = pa.table({n: pa.array(c, t) for (n, t), c in zip(kinds.items(), columns, strict=True)})
    yield from table.to_batches(max_chunksize=50_000)


def _merge(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """Underfull sequences of a group packed as items: where each one goes."""
    rows = list(batches)
    if not sum(map(len, rows)):
        return
    table = pa.Table.from_batches(rows)
    old, fill = table["bin"].to_numpy(), table["fill"].to_numpy()
    bins, places = best_fit(fill, capacity)
    # A merged sequence takes the number of the part that lies at its start.
    name = np.zeros(int(bins.max()) + 1, dtype=np.int64)
    name[bins[places == 0]] = old[places == 0]
    total = np.bincount(bins, weights=fill).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (old, name[bins], places, total[bins])], ["bin", "into", "shift", "fill"])


def pack(docs: DataFrame, path: str, capacity: int = 1024, end_id: int = 2, nearly_full: float = 0.995) -> DataFrame:
    """Places of all documents in sequences of at most ``capacity`` tokens.

    A document is its ids followed by ``end_id``.  Only a longer one is cut:
    its first piece takes what is left over, all others are full.  ``docs``
    needs ``doc_id`` and ``text``; other columns are ignored whatever their
    names, and a null text counts as empty.  Returns one row per piece:
    ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit integers), ``sequence_id`` and ``offset``.  Repeated
    rows are packed once each.  ``path`` is the vocabulary's rank file.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    pieces = written(texts.mapInArrow(lambda b: _pack_partition(b, path, capacity, end_id), PIECES), "pieces")
    enough = int(capacity * nearly_full)
    open_bins = written(pieces.where(F.col("fill") < enough).select("bin", "fill").distinct(), "open-sequences")
    moves = open_bins.select("bin", F.col("bin").alias("into"), F.lit(0).cast("long").alias("shift"))
    left = open_bins.count()
    while left > 1:
        groups = -(-left // MERGED_ITEMS)
        dealt = open_bins.repartition(groups, F.xxhash64("bin", F.lit(left))) if groups > 1 else open_bins.coalesce(1)
        merged = written(dealt.mapInArrow(lambda b: _merge(b, capacity), "bin long, into long, shift long, fill long"), "merged-sequences")
        step = merged.select(F.col("bin").alias("into"), F.col("into").alias("next"), F.col("shift").alias("more"))
        moves = written(
            moves.join(step, "into", "left").select("bin", F.coalesce("next", "into").alias("into"), (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift")),
            "moves",
        )
        open_bins = merged.where(F.col("fill") < enough).select(F.col("into").alias("bin"), "fill").distinct()
        before, left = left, open_bins.count()
        if groups == 1 or left > 0.98 * before:
            break
    moved = pieces.join(moves, "bin", "left")
    return moved.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        F.coalesce("into", "bin").alias("sequence_id"),
        (F.col("place") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )
