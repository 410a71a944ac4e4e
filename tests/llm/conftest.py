import os

import pytest

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, or from (doc_id, text) pairs."""

    def make(*rows):
        pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
        return spark.createDataFrame([(i, text, "en", "web", len(text or "")) for i, text in pairs], COLUMNS)

    return make


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty, blank and very long texts, repeated rows and ids, and columns that operators use inside."""
    long = " ".join(f"w{i % 977}x{i}" for i in range(60_000))
    rows = [(1, None, None, None, None), (2, "", "en", "web", 0), (3, " \n\t ", "en", None, 4), (4, long, "en", "web", len(long)),
            (5, "same text here", "en", "web", 14), (5, "same text here", "en", "web", 14), (5, "another text", "en", "web", 12), (None, "same text here", "en", "web", 14), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, COLUMNS)
    return docs.selectExpr("*", "1 as row_key", "'x' as stats", "2 as kept", "3 as size", "4 as Text_Stats", "5 as cuts", "6 as hash")


@pytest.fixture(scope="session")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="session")
def corpus(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
