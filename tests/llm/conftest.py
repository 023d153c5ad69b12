import pytest

#: Invented rows with everything that could trip an operator.
ODD = [
    (1, "The cat sat on the mat. The cat sat on the mat. It's 'so' warm, isn't it?", "en"),
    (1, "The cat sat on the mat. The cat sat on the mat. It's 'so' warm, isn't it?", "en"),
    (2, None, None),
    (3, "", "en"),
    (None, "A text without an id", None),
    (4, " \t\n  \r\n ", "de"),
    (5, "word " * 3000 + "ende", "de"),
    (6, "x" * 5000, None),
    (7, "Ünï çødé 漢字 \u00a0 😀 12345 !!! ***", "fr"),
    (8, "\x00 control \x1c marks \x85 and </s>", "en"),
    (9, "+" * 50 + "@" * 50 + "1" * 300, "en"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd rows with extra columns whose names clash with those of results."""
    return spark.createDataFrame(
        [(i, t, lang, "s", 7, "x", "y") for i, t, lang in ODD],
        "doc_id long, text string, lang string, source string, n_chars long, score string, term string")
