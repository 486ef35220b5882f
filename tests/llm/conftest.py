import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Rows with nulls, empty and blank texts, ties, repeats and an extra column,
    all made up for the tests."""
    plain = "the cat of the house sat in the sun and the dog of the farm ran to the river with a stick"
    rows = [
        (1, plain, "x"), (2, plain + " again", "x"), (3, None, None), (4, "", "x"), (5, "  ", "x"),
        (6, "two  spaces\tand\na line \n\n end ", None), (7, "word", "x"), (8, "▁ mark ▁▁x \x1e\x1f 日本 語", "x"),
        (9, plain, "x"), (10, "longer " * 3000, "x"), (10, "longer " * 3000, "x"), (None, plain, "x"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


@pytest.fixture(scope="session")
def nothing(docs):
    return docs.limit(0)
