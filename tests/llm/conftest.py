import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, fp string, rank int"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows: nulls, empty and long texts, repeated rows, and columns that clash with internal names."""
    rows = [(1, "one two three four five six", "en", "a", 1, "x", 1), (2, "One two THREE four five six", None, "a", None, None, None),
            (3, None, None, None, None, None, None), (4, "", "en", "b", 0, "x", 1), (None, "text without id", "en", None, 1, "x", 1),
            (5, "word " * 30_000, "en", "b", 1, "x", 1), (1, "one two three four five six", "en", "a", 1, "x", 1)]
    return spark.createDataFrame(rows, DOCUMENTS)
