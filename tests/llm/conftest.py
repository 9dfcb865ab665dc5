import pytest


@pytest.fixture()
def documents(spark):
    """Builds a documents table from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""

    def make(rows):
        rows = [(*r, "a")[:3] for r in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, source string")

    return make


@pytest.fixture(scope="session")
def words():
    """A list of ``n`` made-up words, different for each ``start``."""
    return lambda start, n: [f"w{start}x{i}" for i in range(n)]
