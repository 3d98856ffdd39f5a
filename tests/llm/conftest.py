import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, row string, block int"


@pytest.fixture(scope="session")
def texts(spark):
    """Makes a table of (doc_id, text, lang) rows with other columns whose names operators may use themselves."""

    def make(rows):
        return spark.createDataFrame([(*row, "s", 0, 5, "x", None) for row in rows], SCHEMA)

    return make
