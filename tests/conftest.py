import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from burstline.config import build_session  # noqa: E402

READINGS_DDL = ("user_id string, time_ms long, session_id string, readings array<float>, sensor string, "
                "arrival_ms long, seq long, kafka_partition int")


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=4)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def readings_df(spark, rows):
    """Readings rows: (user_id, time_ms, session_id, readings, sensor, arrival_ms, seq, kafka_partition)."""
    return spark.createDataFrame(rows, READINGS_DDL)
