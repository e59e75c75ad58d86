import pytest

TEXT_SCHEMA = "doc_id long, text string, lang string, row_tag string, measures string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (id, text) pairs, with further columns whose names operators may use themselves."""

    def make(rows):
        return spark.createDataFrame([(i, t, None, "x", "y") for i, t in rows], TEXT_SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up rows: null and repeated ids, null, empty, blank and very long texts, repeated rows."""
    long_text = " ".join(f"w{i % 977}x{i}" for i in range(60_000))
    prose = "every morning the small boat left the harbour before sunrise and came back late with nets full of fish"
    return [
        (1, prose), (1, prose), (2, prose), (2, "another text under the same id"), (None, prose), (None, None),
        (3, None), (4, ""), (5, " \n\t\n "), (6, long_text), (7, "é ü ß naïve"), (8, "one"),
    ]
