"""Entry points over a data folder: each applies one operator, with the
parameters used in production, to a whole table.

``sf_dir`` is the folder that holds ``documents.parquet`` and
``embeddings.parquet``.  Tokenizer files are read from the folder in the
environment variable ``TOKENIZER_DIR``, on every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laketrail.llm.boilerplate import without_boilerplate
from laketrail.llm.embeddings import near_vectors
from laketrail.llm.exact_dedup import exact_duplicates
from laketrail.llm.language_id import identify_languages
from laketrail.llm.packing import pack
from laketrail.llm.pieces import model_path
from laketrail.llm.pii import personal_data
from laketrail.llm.sentencepiece_codec import encoding_digests
from laketrail.llm.simhash import near_duplicates
from laketrail.llm.token_counts import count_tokens
from laketrail.llm.top_k import highest_products

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_MODEL = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 4096 tokens."""
    return count_tokens(_table(spark, sf_dir, "documents"), model_path(PIECE_MODEL), limit=4096)


def boilerplate_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    return without_boilerplate(_table(spark, sf_dir, "documents"), min_sites=10)


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The copy that stays for every document, white space aside."""
    return exact_duplicates(_table(spark, sf_dir, "documents"))


def piece_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to."""
    return encoding_digests(_table(spark, sf_dir, "documents"), model_path(PIECE_MODEL))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classes of documents whose fingerprints of four-word shingles differ in
    four bits or fewer."""
    return near_duplicates(_table(spark, sf_dir, "documents"), words=4, distance=4)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places of all documents in training sequences of 1024 tokens."""
    return pack(_table(spark, sf_dir, "documents"), model_path(BYTE_MODEL), capacity=1024, end_id=2)


def private_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data(_table(spark, sf_dir, "documents"))


def near_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and classes of vectors with a cosine of 0.9 or more."""
    return near_vectors(_table(spark, sf_dir, "embeddings"), cosine=0.9)


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    return identify_languages(_table(spark, sf_dir, "documents"))


def closest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth one."""
    return highest_products(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0, count=20, scale=64)
