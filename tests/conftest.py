"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cropledger.session import build_session
from cropledger.sources.tables import SCHEMAS
from tests.support import append_rows


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.buffer.pageSize": "2m",
        # Use a fractional-hour UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture
def data_dir(tmp_path, samples) -> str:
    """Create a data directory with the rule tables populated and the rest empty, for tests to append rows to."""
    data_path = str(tmp_path / "data")
    for table in SCHEMAS:
        is_rule_table = table in ("crop_markers", "label_rules")
        append_rows(
            data_path,
            table,
            (
                pq.read_table(samples / "sf0.001" / f"{table}.parquet")
                if is_rule_table
                else []
            ),
        )
    return data_path


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "job output")
