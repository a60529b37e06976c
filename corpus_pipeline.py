"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns what it keeps.  All but
the last return documents with the columns they came with.  A stage's result is
written as Parquet before the next one reads it, so a lost executor costs one
stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laketrail.llm import language_id, packing, pii, queries
from laketrail.llm.exact_dedup import without_copies
from laketrail.llm.pieces import model_path
from laketrail.llm.simhash import one_of_each
from laketrail.llm.storage import written


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str, languages: list[str] | None = None) -> DataFrame:
    """Documents in one of ``languages``, by default in any that the labelled
    ones among them teach.  Texts that are missing or have no letters go."""
    model = language_id.train(docs)
    wanted = model.languages if languages is None else languages
    found = language_id.predicted(spark.sparkContext.broadcast(model))
    return docs.where(found["lang_pred"].isin(wanted))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, white space aside."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return one_of_each(docs, words=4, distance=4)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; ``n_chars``
    follows the new text."""
    redacted = docs.withColumn("text", pii.redacted("text"))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else redacted


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in training sequences of 1024 tokens."""
    return packing.pack(docs, model_path(queries.BYTE_MODEL), capacity=1024, end_id=2)


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
