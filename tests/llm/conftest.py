import pytest

# Made-up documents: nulls, blanks, one very long word, repeated rows, and columns named like results.
ODD_TEXTS = [None, "", "   \n\t ", "x" * 100_000, "word", "Ünï cödé 漢字 \U0001F600", "a\r\nb\n\na\r\n", "a b c d e f " * 3000]


@pytest.fixture
def odd_documents(spark):
    rows = [(i, t, "a", 1, True) for i, t in enumerate(ODD_TEXTS)] + [(4, "word", "a", 1, True), (8, "one two", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, n_words int, kept boolean")


@pytest.fixture
def no_documents(odd_documents):
    return odd_documents.limit(0)
