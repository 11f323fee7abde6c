import pytest


# Texts made up for these tests: nulls, blanks, other scripts, repeated and very long ones.
ODD_TEXTS = [
    None, "", "   \n\t ", "one", "Ünïcode 漢字 ✓ text", "a b c d e", "same words here for two rows", "same words here for two rows",
    "word " * 3000, "x" * 20000, "\n\n\n", "UPPER lower 123 $$$ ### |",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd documents with null and repeated ids, extra columns and a repeated row."""
    rows = [(i if i % 5 else None, t, "en" if i % 2 else None, f"extra{i}") for i, t in enumerate(ODD_TEXTS)]
    rows += [(7, "another text with a used id", "xx", None), rows[6]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
