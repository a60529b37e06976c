import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep_id string, n_tokens string, node string, found string"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made up for the tests: nulls, repeated rows, blank, long and strange
    texts, and columns named like those that the operators return."""
    texts = [
        (1, "The cat sat on the mat and looked at the dog. " * 3, "en"),
        (2, "The cat sat on the mat and looked at the dog.\n" * 3, "en"),
        (3, "Der Hund und die Katze liegen unter dem Tisch und schlafen.", "de"),
        (3, "Der Hund und die Katze liegen unter dem Tisch und schlafen.", "de"),
        (4, None, None),
        (5, "", "en"),
        (6, "  \t\n ", None),
        (7, "x" * 40_000, "en"),
        (8, "a " * 30_000, "en"),
        (9, "漢字 😀 ͸ ▁ <s> <|endoftext|> é", "de"),
        (None, "The cat sat on the mat and looked at the dog. " * 3, "en"),
        (None, None, None),
        (11, "42 $$$ 17", None),
    ]
    rows = [(i, t, lang, f"src{k % 3}" if k % 5 else None, None, "a", "b", "c", "d") for k, (i, t, lang) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")
