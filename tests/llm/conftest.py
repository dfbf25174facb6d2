import pytest
from pyspark.sql import functions as F

from txnguard.session import shared_dir

WORDS = [f"w{i}" for i in range(400)]


def passage(start, n):
    """``n`` made-up words in a fixed order."""
    return " ".join(WORDS[(start + i * 7) % 400] + chr(97 + i % 26) for i in range(n))


#: Made-up rows with nulls, blanks, repeated rows, a repeated id and one long text.
ODD_ROWS = [
    (1, passage(0, 80), "b"),
    (2, passage(0, 80) + " ", "a"),
    (3, passage(0, 79) + " changed", None),
    (4, None, "a"),
    (5, "", "a"),
    (6, " \n", None),
    (7, passage(5, 60) + " " + passage(0, 80), "b"),
    (8, "short text", "b"),
    (8, "short text", "b"),
    (8, "another text under a used id", "c"),
    (None, passage(11, 70), "c"),
    (9, " ".join(passage(i, 100) for i in range(100, 160)), "b"),
]


@pytest.fixture(scope="session")
def odd(spark):
    shared_dir(spark)
    rows = spark.createDataFrame(ODD_ROWS, "doc_id long, text string, source string")
    # Names that operators use themselves must not clash.
    return rows.withColumns({n: F.lit(1) for n in ("id", "row", "size", "shard", "node", "severity", "key", "n_words")})


@pytest.fixture(scope="session")
def empty(odd):
    return odd.where("false")
