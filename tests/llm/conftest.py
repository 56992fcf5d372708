import pytest

#: Made-up rows for the tests: null, empty and blank texts, one-word and very long ones.
ODD_TEXTS = [None, "", "  \n\t ", "word", "x" * 400_000, "many words " * 60_000, "éß \U0001f600 中"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with a repeated row, a null id and columns whose names clash with results."""
    rows = [(i, t, None, 1.0) for i, t in enumerate(ODD_TEXTS)] + [(3, "word", "en", 2.0), (None, "no id here", "en", 3.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, score double")
