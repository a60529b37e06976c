"""Language identification by string kernels.

The kernel of two texts is the number of character n-grams (one to three
characters) that occur in both, divided by the geometric mean of how many each
has: a blended spectrum of presences.  Some labelled texts are landmarks; the
Nyström method describes a text by its kernel with them.  On top of that, ridge
regression learns one score per language against the rest.

The kernel is linear in the presences of n-grams.  Landmarks and regression
weights can thus be multiplied once, and a batch of texts is scored by one
product of its presence matrix with the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

UNDETERMINED = "und"

# Letters share 63 symbols; everything else is a blank.  N-grams of up to three
# symbols then have numbers below GRAMS.
SYMBOLS = 64
SLICES = 16
GRAMS = SYMBOLS + SYMBOLS**2 + SYMBOLS**3

PREDICTION = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """The symbol of every code point: a to z have their own, in either case;
    other letters share the rest by their number, and marks count as blanks."""
    table = np.zeros(0x110000, dtype=np.int32)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            table[point] = low - 96 if 97 <= low <= 122 else 27 + low % 37
    return table


def present_grams(text: str | None, flags: np.ndarray) -> np.ndarray | None:
    """Numbers of the n-grams in a whole text; None for a text without letters.

    ``flags`` is a zeroed array of ``GRAMS`` booleans, and is left zeroed.
    """
    points = np.frombuffer((text or "").encode("utf-32-le"), dtype=np.uint32)
    for start in range(0, max(len(points), 1), 1 << 20):
        one = _symbols()[points[start : start + (1 << 20) + 2]]
        two = one[:-1] * SYMBOLS + one[1:]
        flags[one] = True
        flags[two + SYMBOLS] = True
        flags[two[:-1] * SYMBOLS + one[2:] + (SYMBOLS + SYMBOLS**2)] = True
    found = np.flatnonzero(flags)
    flags[found] = False
    return found if len(found) and (found[0] > 0 or len(found) > 1 and found[1] < SYMBOLS) else None


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a row per known n-gram (``row_of``; the last row, for
    all others, is zero) and a column per language."""

    languages: list[str]
    row_of: np.ndarray
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text, and its share of the score."""
        flags = np.zeros(GRAMS, dtype=bool)
        found = [present_grams(t, flags) for t in texts]
        known = [k for k, grams in enumerate(found) if grams is not None] if self.languages else []
        languages, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        for start in range(0, len(known), 128):
            rows = known[start : start + 128]
            presence = np.zeros((len(rows), len(self.weights)), dtype=np.float32)
            for row, k in enumerate(rows):
                presence[row, self.row_of[found[k]]] = 1
            size = np.sqrt([len(found[k]) for k in rows])
            raw = (presence @ self.weights) / size[:, None]
            shares = np.exp(4 * (raw - raw.max(axis=1, keepdims=True)))
            shares /= shares.sum(axis=1, keepdims=True)
            for k, best, share in zip(rows, raw.argmax(axis=1), shares.max(axis=1), strict=True):
                languages[k], scores[k] = self.languages[best], float(share)
        return languages, scores


def _sampled_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams of each text, once for all its copies in these batches."""
    flags = np.zeros(GRAMS, dtype=bool)
    seen = set()
    for batch in batches:
        new = []
        for row, key in enumerate(zip(batch["lang"].to_pylist(), batch["hash"].to_pylist(), strict=True)):
            if key not in seen:
                seen.add(key)
                new.append(row)
        found = [present_grams(batch["text"][row].as_py(), flags) for row in new]
        yield pa.RecordBatch.from_arrays([batch["lang"].take(pa.array(new, pa.int64())), batch["hash"].take(pa.array(new, pa.int64())), pa.array(found, pa.list_(pa.int32()))], ["lang", "hash", "grams"])


def train(labelled: DataFrame, per_language: int = 400, landmarks: int = 80, ridge: float = 1e-2) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of a sample of ``per_language`` different
    texts of each language, or all if it has fewer; ``landmarks`` of them are
    landmarks.

    The sample has the texts with the smallest hashes, so it depends neither on
    how rows are stored nor on how many copies a text has.  Rows without letters
    or a language teach nothing; without any other rows, the model finds every
    text undetermined.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text", F.xxhash64("text").alias("hash"))
    drawn = usable.select("lang", "hash").distinct().withColumn("slice", F.pmod("hash", F.lit(SLICES)))
    # The smallest of each slice first, so that no task gets a whole language.
    for keys in (["lang", "slice"], ["lang"]):
        drawn = drawn.withColumn("place", F.row_number().over(Window.partitionBy(*keys).orderBy("hash"))).where(F.col("place") <= per_language)
    drawn = drawn.select("lang", "hash")
    sample = usable.join(F.broadcast(drawn), ["lang", "hash"], "left_semi").select("lang", "hash", "text")
    rows = sample.mapInArrow(_sampled_grams, "lang string, hash long, grams array<int>").where("grams IS NOT NULL").dropDuplicates(["lang", "hash"]).collect()
    if not rows:
        return LanguageModel([], np.zeros(GRAMS, dtype=np.int32), np.zeros((1, 0), dtype=np.float32))
    rows.sort(key=lambda r: (r.lang, len(r.grams), r.grams[:50]))
    languages = sorted({r.lang for r in rows})
    grams = [np.array(r.grams) for r in rows]
    chosen = []
    for lang in languages:
        own = [k for k, r in enumerate(rows) if r.lang == lang]
        chosen += [own[k] for k in np.unique(np.linspace(0, len(own) - 1, min(landmarks, len(own))).astype(int))]
    known = np.unique(np.concatenate([grams[k] for k in chosen])) if chosen else np.zeros(0, dtype=np.int64)
    row_of = np.full(GRAMS, len(known), dtype=np.int32)
    row_of[known] = np.arange(len(known))

    marks = np.zeros((len(known) + 1, len(chosen)))
    for column, k in enumerate(chosen):
        marks[row_of[grams[k]], column] = 1 / np.sqrt(len(grams[k]))
    kernel = np.stack([marks[row_of[g[row_of[g] < len(known)]]].sum(axis=0) / np.sqrt(len(g)) for g in grams])
    values, vectors = np.linalg.eigh(kernel[chosen])
    kept = values > 1e-8 * values.max()
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    features = kernel @ whiten
    targets = np.where(np.array([r.lang for r in rows])[:, None] == np.array(languages), 1.0, -1.0)
    balance = 1 / np.array([sum(r.lang == lang for r in rows) for lang in languages])[[languages.index(r.lang) for r in rows]]
    left = features.T @ (features * balance[:, None])
    solved = np.linalg.solve(left + ridge * np.eye(len(left)) / len(left), features.T @ (targets * balance[:, None]))
    return LanguageModel(languages, row_of, (marks @ (whiten @ solved)).astype(np.float32))


def predicted(model: Broadcast, text: str = "text") -> Column:
    """Column with ``lang_pred`` and ``score`` of the column ``text``.

    Whole texts are read.  A null text or one without letters is ``und``, with
    score 0.  ``model`` is a broadcast :class:`LanguageModel`, whose size
    depends on the landmarks only.
    """

    @F.arrow_udf(PREDICTION)
    def predict(texts: pa.Array) -> pa.Array:
        languages, scores = [], []
        for start in range(0, len(texts), 512):
            found = model.value.predict(texts.slice(start, 512).to_pylist())
            languages += found[0]
            scores += found[1]
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return predict(text)


def held_out(folds: int = 5) -> Column:
    """Whether a document is kept from training: one of ``folds`` by ``doc_id``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """The language of every document, learned from four fifths of them.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; other columns are ignored
    whatever their names.  Returns one row per input row, repeated ones
    included: ``doc_id``, ``held_out`` (not used for training), ``lang_pred``
    (``und`` for texts without letters) and ``score`` between 0 and 1.
    Documents without a ``doc_id`` are not used for training either.
    """
    model = train(docs.where(~held_out()).where("doc_id IS NOT NULL"))
    found = predicted(docs.sparkSession.sparkContext.broadcast(model))
    return docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")
