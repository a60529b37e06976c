"""Near-duplicate documents by SimHash.

Documents get a 64-bit fingerprint of their word shingles.  Fingerprints that
differ in few bits are linked, and each connected group is one class.

The links are found by joining binary tries with themselves.  With ``d`` bits
to spare and ``d + 2`` blocks of bits, two linked fingerprints agree in two
blocks at least, so there is a trie for every pair of blocks and every value
they hold.  A join walks down a trie with pairs of nodes, adds up the bits in
which the two paths differ and gives a pair up once they are over ``d``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laketrail.llm.components import connected_components, join_labels
from laketrail.llm.groups import deal_groups, group_numbers, whole_groups
from laketrail.llm.storage import written

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

# Node pairs handled at once, and fingerprints of one trie in one task.
FRONTIER = 1 << 18
TRIE_ROWS = 20_000


def fingerprint(text: str | None, words: int, seed: int = 42) -> int:
    """The SimHash of a text's shingles of ``words`` words; 0 without words."""
    tokens = text.encode().translate(LOWER).split() if text else []
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1].tolist()
    last = ends[words - 1 :].tolist() or [len(joined)]
    ones = np.zeros(64, dtype=np.int64)
    xxh64 = xxhash.xxh64_intdigest
    for at in range(0, len(last), 1 << 16):
        part = last[at : at + (1 << 16)]
        hashes = np.fromiter((xxh64(joined[a:b], seed) for a, b in zip(starts[at:], part)), dtype=">u8", count=len(part))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(last)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = 5) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), words) for t in batch["text"]), dtype=np.uint64, count=len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, bits long")


def _descend(bits: np.ndarray, trie: np.ndarray, distance: int, pairs: tuple[np.ndarray, ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked rows below pairs of trie nodes.

    ``bits`` is sorted within each trie.  A node is a range of rows that share
    their first bits: ``pairs`` holds both ranges, the bits that differ so far
    and the next bit to compare.
    """
    ones = [np.r_[0, np.cumsum((bits >> np.uint64(63 - d)) & np.uint64(1), dtype=np.int64)] for d in range(64)]
    stack = [(0, *pairs)]
    while stack:
        depth, a, a_end, b, b_end, errors = stack.pop()
        if len(a) > FRONTIER:
            half = len(a) // 2
            stack += [(depth, *(x[:half] for x in (a, a_end, b, b_end, errors))), (depth, *(x[half:] for x in (a, a_end, b, b_end, errors)))]
            continue
        few = (a_end - a) * (b_end - b) <= 16
        if few.any() or depth == 64:
            few |= depth == 64
            yield from _compare(bits, distance, a[few], a_end[few], b[few], b_end[few])
            a, a_end, b, b_end, errors = (x[~few] for x in (a, a_end, b, b_end, errors))
        if not len(a):
            continue
        count = ones[depth]
        a_cut, b_cut = a_end - (count[a_end] - count[a]), b_end - (count[b_end] - count[b])
        same = a == b
        children = (
            (a, a_cut, b, b_cut, errors, np.ones(len(a), dtype=bool)),
            (a_cut, a_end, b_cut, b_end, errors, np.ones(len(a), dtype=bool)),
            (a, a_cut, b_cut, b_end, errors + 1, np.ones(len(a), dtype=bool)),
            (a_cut, a_end, b, b_cut, errors + 1, ~same),
        )
        below = [[x[keep] for x in child[:5]] for child in children for keep in [child[5] & (child[0] < child[1]) & (child[2] < child[3]) & (child[4] <= distance)]]
        stack.append((depth + 1, *(np.concatenate(x) for x in zip(*below, strict=True))))


def _compare(bits, distance, a, a_end, b, b_end) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked rows among all rows of two small ranges."""
    width = b_end - b
    n = (a_end - a) * width
    for at in range(0, len(n), FRONTIER):
        part = slice(at, at + FRONTIER)
        owner = np.repeat(np.arange(len(n))[part], n[part])
        k = np.arange(len(owner)) - np.repeat(np.cumsum(n[part]) - n[part], n[part])
        x, y = a[owner] + k // width[owner], b[owner] + k % width[owner]
        close = (x < y) & (np.bitwise_count(bits[x] ^ bits[y]) <= distance)
        yield x[close], y[close]


def trie_links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links within each trie of a stream of rows sorted by trie.

    A trie that was split comes as two sides to be compared with one another.
    Returned are not all links, but enough to connect what is linked.
    """
    for table in whole_groups(batches, ["blocks", "value"]):
        node, side = table["node"].to_numpy(), table["side"].to_numpy()
        bits = table["bits"].to_numpy().view(np.uint64)
        trie = group_numbers(table, ["blocks", "value"])
        order = np.lexsort((bits, side, trie))
        node, side, bits, trie = node[order], side[order], bits[order], trie[order]
        start = np.flatnonzero(np.r_[True, (trie[1:] != trie[:-1]) | (side[1:] != side[:-1])])
        end = np.r_[start[1:], len(trie)]
        alone = side[start] == 0
        left, right = np.flatnonzero(side[start] == 1), np.flatnonzero(side[start] == 2)
        left = left[np.isin(trie[start[left]], trie[start[right]])]
        right = right[np.isin(trie[start[right]], trie[start[left]])]
        pairs = (np.r_[start[alone], start[left]], np.r_[end[alone], end[left]], np.r_[start[alone], start[right]], np.r_[end[alone], end[right]])
        labels = np.arange(len(node))
        for x, y in _descend(bits, trie, distance, (*pairs, np.zeros(len(pairs[0]), dtype=np.int64))):
            labels = join_labels(labels, x, y)
        linked = np.flatnonzero(labels != np.arange(len(node)))
        if len(linked):
            yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[labels[linked]])], ["a", "b"])


def fingerprint_links(nodes: DataFrame, distance: int) -> DataFrame:
    """Links that connect all fingerprints at most ``distance`` bits apart.

    ``nodes`` holds distinct ``bits`` with a ``node`` number.  A trie with
    over ``TRIE_ROWS`` rows is split: every two of its parts meet in a task.
    """
    n = distance + 2
    edges = [round(64 * k / n) for k in range(n + 1)]
    masks = [((1 << (b - a)) - 1) << (64 - b) for a, b in zip(edges, edges[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in (x | y for x, y in combinations(masks, 2))]
    keys = F.explode(F.array(*[F.struct(F.lit(k).alias("blocks"), F.col("bits").bitwiseAND(F.lit(m)).alias("value")) for k, m in enumerate(signed)]))
    rows = nodes.select("node", "bits", keys.alias("key")).select("node", "bits", "key.*")
    dealt = deal_groups(rows, ["blocks", "value"], "bits", TRIE_ROWS)
    return dealt.mapInArrow(lambda batches: trie_links(batches, distance), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, distance: int = 3) -> DataFrame:
    """The fingerprint and class of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored whatever
    their names.  Returns one row per input row: ``doc_id``, ``fingerprint``
    (16 hex digits) and ``component_id``, the smallest ``doc_id`` reachable
    over fingerprints that differ in ``distance`` bits at most.  A text
    without words, a null text included, has fingerprint zero and links like
    any other.  A row without a ``doc_id`` gets the class of equal
    fingerprints (null if there is none) but connects nothing.
    """
    marked = written(fingerprints(docs, words), "fingerprints")
    nodes = written(marked.where("doc_id IS NOT NULL").groupBy("bits").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    classes = connected_components(fingerprint_links(nodes, distance))
    of_bits = nodes.join(classes, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return marked.join(of_bits, "bits", "left").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, words: int = 5, distance: int = 3) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is the smallest of its class, with
    all their columns.  Rows without a ``doc_id`` have no class and stay."""
    gone = near_duplicates(docs, words, distance).where("doc_id <> component_id").select(F.col("doc_id").alias("gone_id"))
    return docs.join(gone, docs["doc_id"] == gone["gone_id"], "left_anti")
