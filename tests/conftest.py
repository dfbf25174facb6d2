import os
import tempfile

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import types as T

from txnguard import schema as S


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="txnguard-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("txnguard-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="txnguard-case-")


BATCH_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in S.REQUIRED_FIELDS]
    + [T.StructField("load_id", T.LongType()), T.StructField("line_no", T.LongType())]
)

GOOD = {
    "event_id": "11111111-1111-1111-1111-111111111111",
    "event_type": "deposit",
    "event_ts": "2026-01-01T00:00:00Z",
    "source": "atm",
    "account_id": "acct-1",
    "amount": "10.00",
    "status": "POSTED",
}


def event(line_no, **changes):
    """A valid inbound line with the given fields changed (all values made up for tests)."""
    row = dict(GOOD)
    row["event_id"] = f"{line_no:08d}-1111-1111-1111-111111111111"
    row.update(changes)
    return tuple(row[f] for f in S.REQUIRED_FIELDS) + (1, line_no)


def batch(spark, rows):
    return spark.createDataFrame(rows, BATCH_SCHEMA)
