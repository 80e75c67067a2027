import os

import pytest

from keelson.llm.packing import RANKS_FILE

#: Made-up texts with the odd cases: null, empty, blank, copies, one word, no letters, very long.
ODD = [
    (1, "alpha beta gamma delta epsilon zeta eta theta iota kappa lamda mu nu xi omicron pi", "en", "a"),
    (2, "alpha beta  gamma delta epsilon\nzeta eta theta iota kappa lamda mu nu xi omicron pi", "en", "a"),
    (3, None, "en", None),
    (4, "", None, "b"),
    (5, " \t\n", "fr", "b"),
    (6, "word", "en", "c"),
    (7, "12345 67 !!", None, "c"),
    (8, "le chat est sur la table " * 4000, "fr", "c"),
    (None, "alpha beta gamma", "en", "a"),
    (1, "alpha beta gamma delta epsilon zeta eta theta iota kappa lamda mu nu xi omicron pi", "en", "a"),
    (9, "Intro alpha beta gamma delta epsilon zeta eta theta iota kappa lamda mu nu xi omicron pi", "en", None),
]
SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The odd rows with extra columns named like the operators' own."""
    rows = [(*row, 5, "x") for row in ODD]
    return spark.createDataFrame(rows, SCHEMA + ", id long, size string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
