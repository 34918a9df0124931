import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, file string, ROW int, id string, length int"


@pytest.fixture()
def documents(spark):
    """Builds a documents table from (doc_id, text) or (doc_id, text, lang) rows.

    It has extra columns with names that the operators use themselves.
    """

    def build(rows):
        filled = [(r[0], r[1], r[2] if len(r) > 2 else None, None, None, "f", 7, "x", 3) for r in rows]
        return spark.createDataFrame(filled, SCHEMA)

    return build
