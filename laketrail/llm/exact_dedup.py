"""Exact duplicates of documents, found by exchanging compressed fingerprints.

1. Every partition hashes its texts, sorts the hashes and sends each owner of
   a range of hash space its share, Golomb-coded: the gaps between sorted
   hashes are near-geometric, which is what the code is made for.
2. An owner sees all hashes of its range and answers with a bitmap that marks
   the slots of hashes that occurred more than once.  All answers together
   have a fixed size, so they are broadcast.
3. Every partition goes over its texts again.  Those in unmarked slots are
   single and stay where they are.  Only suspects are shuffled, and their
   bytes are compared.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laketrail.llm.storage import written

BLANKS = b" \t\n\v\f\r"

# Bytes of suspects that a task holds to combine copies before the shuffle, what a
# row takes of them besides its text, and the most rows that are sent as one.
HELD_BYTES = 32 << 20
ROW_BYTES = 100
MEMBERS = 5_000

MEMBER = "struct<doc_id: long, n_chars: long>"
GROUPS = f"text_sha256 string, doc_id long, n_chars long, members array<{MEMBER}>, body binary, sent string"
CHECKED = "sent string, text_class string, keep_id long, leads boolean, n long"


@dataclass(frozen=True)
class Sizes:
    """Hash space is split among 2**``owners`` tasks, and their bitmaps have
    2**``slots`` bits together."""

    owners: int
    slots: int

    @classmethod
    def of(cls, rows: int) -> Sizes:
        """An owner gets about four million hashes.  There are 16 slots or more
        for each text, but no more than 2**31, which take 256 MB: past 130 million
        texts, more single texts are suspected, and their bytes compared."""
        return cls(min(max(8, (rows >> 22).bit_length()), 24), min(max(26, (16 * rows).bit_length()), 31))


def normalised(text: str | None) -> bytes:
    """The UTF-8 bytes of a text without white space; none for no text."""
    return text.encode().translate(None, BLANKS) if text else b""


def golomb_encode(values: np.ndarray) -> bytes:
    """Sorted unsigned integers as a Golomb code with a power of two.

    Each gap is split into a quotient, written as that many zeros and a one,
    and a remainder of fixed width.  Quotients and remainders are kept apart.
    """
    gaps = np.diff(values, prepend=np.uint64(0))
    mean = int(values[-1]) // len(values) if len(values) else 0
    width = max(0, mean.bit_length() - 1)
    quotients = (gaps >> np.uint64(width)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + len(gaps), dtype=np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    shifts = np.arange(width - 1, -1, -1, dtype=np.uint64)
    rest = ((gaps[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)
    return struct.pack("<QB", len(gaps), width) + np.packbits(unary).tobytes() + np.packbits(rest).tobytes()


def golomb_decode(code: bytes) -> np.ndarray:
    """The integers of :func:`golomb_encode`."""
    n, width = struct.unpack_from("<QB", code)
    body = np.frombuffer(code, dtype=np.uint8, offset=9)
    tail = (n * width + 7) // 8
    ends = np.flatnonzero(np.unpackbits(body[: len(body) - tail]))[:n]
    quotients = np.diff(ends, prepend=-1) - 1
    rest = np.unpackbits(body[len(body) - tail :])[: n * width].reshape(n, width).astype(np.uint64)
    shifts = np.arange(width - 1, -1, -1, dtype=np.uint64)
    return np.cumsum((quotients.astype(np.uint64) << np.uint64(width)) + (rest << shifts).sum(axis=1, dtype=np.uint64), dtype=np.uint64)


def _send(batches: Iterator[pa.RecordBatch], sizes: Sizes) -> Iterator[pa.RecordBatch]:
    """One coded message for each owner.  A hash that repeats within the
    partition is sent twice, which is enough to mark it."""
    seen = [np.fromiter((_hash(normalised(t.as_py())) for t in b["text"]), dtype=np.uint64, count=len(b)) for b in batches]
    values, counts = np.unique(np.concatenate(seen or [np.zeros(0, np.uint64)]), return_counts=True)
    values = np.repeat(values, np.minimum(counts, 2))
    shift = np.uint64(64 - sizes.owners)
    owners, start = np.unique(values >> shift, return_index=True)
    codes = [golomb_encode(x & np.uint64((1 << (64 - sizes.owners)) - 1)) for x in np.split(values, start[1:])] if len(values) else []
    yield pa.RecordBatch.from_arrays([pa.array(owners.astype(np.int32)), pa.array(codes, pa.binary())], ["owner", "code"])


def _answer(owner: tuple, messages: Iterator[pa.RecordBatch], sizes: Sizes) -> Iterator[pa.RecordBatch]:
    """The bitmap of an owner: a bit for each slot that holds a repeated hash."""
    values = np.sort(np.concatenate([golomb_decode(c.as_py()) for m in messages for c in m["code"]]))
    repeated = values[1:][values[1:] == values[:-1]]
    bits = np.zeros(1 << (sizes.slots - sizes.owners), dtype=np.uint8)
    bits[(repeated >> np.uint64(64 - sizes.slots)).astype(np.int64)] = 1
    yield pa.RecordBatch.from_arrays([pa.array([owner[0].as_py()], pa.int32()), pa.array([np.packbits(bits).tobytes()])], ["owner", "bitmap"])


def _hash(body: bytes) -> int:
    return int.from_bytes(hashlib.sha256(body).digest()[:8], "big")


def _order(member: tuple) -> tuple:
    """Most characters first, then the smallest doc_id, rows without one last."""
    doc_id, n_chars = member
    return -n_chars, doc_id is None, doc_id or 0


def _combine(batches: Iterator[pa.RecordBatch], marked: np.ndarray, slots: int) -> Iterator[pa.RecordBatch]:
    """Texts of a partition with their rows; suspects carry their bytes, and
    equal ones share one row."""
    held: dict[bytes, list[tuple]] = {}
    size = 0
    for batch in batches:
        single = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            text = text.as_py() or ""
            body = normalised(text)
            slot = _hash(body) >> (64 - slots)
            if marked[slot >> 3] >> (7 - (slot & 7)) & 1:
                if body not in held:
                    held[body] = []
                    size += len(body)
                held[body].append((doc_id, len(text)))
                size += ROW_BYTES
            else:
                single.append((hashlib.sha256(body).hexdigest(), [(doc_id, len(text))], None))
        if single:
            yield _groups(single)
        if size > HELD_BYTES:
            yield from _flush(held)
            held, size = {}, 0
    yield from _flush(held)


def _flush(held: dict[bytes, list[tuple]], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The held texts; one with very many rows is sent several times."""
    groups = []
    for body, members in held.items():
        members.sort(key=_order)
        digest = hashlib.sha256(body).hexdigest()
        for at in range(0, len(members), MEMBERS):
            groups.append((digest, members[at : at + MEMBERS], body))
            if len(groups) == rows:
                yield _groups(groups)
                groups = []
    if groups:
        yield _groups(groups)


def _groups(rows: list[tuple]) -> pa.RecordBatch:
    sha, members, body = zip(*rows, strict=True)
    kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("n_chars", pa.int64())]))
    named = pa.array([[{"doc_id": d, "n_chars": n} for d, n in m] for m in members], kind)
    first = [m[0] for m in members]
    columns = [pa.array(sha), pa.array([d for d, _ in first], pa.int64()), pa.array([n for _, n in first], pa.int64()), named, pa.array(body, pa.binary()), pa.array([uuid.uuid4().hex for _ in rows])]
    return pa.RecordBatch.from_arrays(columns, ["text_sha256", "doc_id", "n_chars", "members", "body", "sent"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the bytes of rows that come sorted by digest, best row first.

    Rows with one digest normally hold one text; should two texts ever share a
    digest, each gets a class of its own.
    """
    sha, texts = None, {}
    for batch in batches:
        classes, keeps, leads = [], [], []
        for digest, doc_id, body in zip(batch["text_sha256"].to_pylist(), batch["doc_id"].to_pylist(), batch["body"], strict=True):
            if digest != sha:
                sha, texts = digest, {}
            body = body.as_py()
            leads.append(body not in texts)
            number, keep = texts.setdefault(body, (len(texts), doc_id))
            classes.append(f"{digest}-{number}")
            keeps.append(keep)
        yield pa.RecordBatch.from_arrays([batch["sent"], pa.array(classes, pa.string()), pa.array(keeps, pa.int64()), pa.array(leads, pa.bool_()), batch["n"]], ["sent", "text_class", "keep_id", "leads", "n"])


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every document, the copy that stays.

    Texts are equal when they are once all white space (blank, tab, line feed,
    vertical tab, form feed, carriage return) is deleted; a null text counts
    as empty.  Of equal texts the one with the most characters stays, then the
    one with the smallest ``doc_id``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored whatever
    their names.  Returns one row per input row: ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` (of the text without white
    space).  Of rows that repeat both ``doc_id`` and text, one is kept.  A row
    without a ``doc_id`` comes last among equals; ``keep_id`` is null if it stays.
    """
    return _compared(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def _compared(docs: DataFrame) -> DataFrame:
    """As :func:`exact_duplicates`, with each row's number of characters."""
    spark = docs.sparkSession
    sizes = Sizes.of(docs.count())
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    messages = texts.select("text").mapInArrow(lambda batches: _send(batches, sizes), "owner int, code binary")

    def answer(owner: tuple, messages: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _answer(owner, messages, sizes)

    answers = messages.groupBy("owner").applyInArrow(answer, "owner int, bitmap binary")
    width = 1 << (sizes.slots - sizes.owners - 3)
    bitmap = np.zeros(width << sizes.owners, dtype=np.uint8)
    for row in answers.collect():
        bitmap[row.owner * width : (row.owner + 1) * width] = np.frombuffer(row.bitmap, dtype=np.uint8)
    marked = spark.sparkContext.broadcast(bitmap)
    groups = written(texts.mapInArrow(lambda batches: _combine(batches, marked.value, sizes.slots), GROUPS), "texts")

    single = groups.where("body IS NULL").select("text_sha256", F.explode("members").alias("member"))
    # The rows of a text stay behind while its bytes are compared.
    suspects = groups.where("body IS NOT NULL").select("text_sha256", "doc_id", "n_chars", "body", "sent", F.size("members").cast("long").alias("n"))
    best_first = suspects.repartition("text_sha256").sortWithinPartitions("text_sha256", F.desc("n_chars"), F.asc_nulls_last("doc_id"))
    checked = written(best_first.mapInArrow(_verify, CHECKED), "compared-texts")
    of_class = checked.groupBy("text_class").agg(F.sum("n").alias("group_size"))
    members = groups.where("body IS NOT NULL").select("sent", "text_sha256", F.posexplode("members").alias("place", "member"))
    copies = members.join(checked.join(of_class, "text_class"), "sent")
    return single.select("member.*", F.col("member.doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256").union(
        copies.select("member.*", "keep_id", "group_size", F.expr("leads AND place = 0").alias("kept"), "text_sha256")
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text stays, with all their columns.

    Of rows that repeat a ``doc_id`` and, white space aside, its text, the one
    with the most characters stays, and of those any one.
    """
    found = _compared(docs)
    kept = found.where("kept").select(F.col("doc_id").alias("kept_id"), F.col("n_chars").alias("kept_chars"), "text_sha256")
    text = F.coalesce(docs["text"], F.lit(""))
    digest = F.sha2(F.regexp_replace(text, r"[ \t\n\x0B\f\r]+", ""), 256)
    same = docs["doc_id"].eqNullSafe(kept["kept_id"]) & (F.length(text) == kept["kept_chars"]) & (digest == kept["text_sha256"])
    stays = docs.join(kept, same, "left_semi")
    if found.where("doc_id <=> keep_id AND NOT kept").isEmpty():
        return stays
    return stays.withColumn("_digest", digest).dropDuplicates(["doc_id", "_digest"]).drop("_digest")
