"""Shared fixtures: one local Spark session and the test-data folder.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; there is no default.
"""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

TABLES = ("shoppers", "purchases", "shopper_feed", "purchase_feed", "shopper_exports")


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tillroll-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    return session


@pytest.fixture()
def out_dir(tmp_path) -> str:
    """A fresh folder for one test's outputs."""
    return str(tmp_path)


def rows(df) -> list[tuple]:
    """Rows of a DataFrame as tuples (lists turned into tuples)."""
    return [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()]


def report_text(path: str) -> list[str]:
    """Lines of a report folder: part files concatenated in name order."""
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    lines: list[str] = []
    for name in parts:
        with open(os.path.join(path, name), encoding="utf-8", newline="") as fh:
            text = fh.read()
        lines.extend(text.split("\n")[:-1] if text else [])
    return lines
