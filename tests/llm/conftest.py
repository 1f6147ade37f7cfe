import os

import pytest

from towerlens.llm.corpus import documents


@pytest.fixture(scope="session")
def corpus(spark, data_root):
    """The documents of the smallest data set."""
    return documents(spark, os.path.join(data_root, "sf0.001"))


@pytest.fixture(scope="session")
def odd_rows(spark):
    """Documents made up for the tests: null, empty and repeated rows, and a column that clashes with results."""
    rows = [(1, "alpha beta gamma delta", "a", 1), (2, "alpha beta gamma delta", "a", 1), (2, "alpha beta gamma delta", "a", 1),
            (None, "alpha beta gamma delta", None, 1), (3, None, "b", None), (4, "", "b", 0), (5, " \n\t", None, 3),
            (6, "one", "b", 3), (7, "Ä́ ß \U0001F600 a\x00b", "b", 9), (8, "x y " * 3000, "b", 9), (None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept int")
