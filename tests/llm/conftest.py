import os
from pathlib import Path

import pytest

# Python workers import the package from here, wherever pytest was started.
os.environ["PYTHONPATH"] = os.pathsep.join(
    filter(None, [str(Path(__file__).parents[2]), os.environ.get("PYTHONPATH")]))


@pytest.fixture
def documents(spark):
    """Make a documents table from (doc_id, text) pairs, with columns that operators also use."""
    def make(rows):
        return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 2}", 1, "own") for i, t in rows],
                                     "doc_id long, text string, lang string, source string, n_words long, epoch string")
    return make


@pytest.fixture
def labels(spark):
    def make(rows):
        return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    return make
