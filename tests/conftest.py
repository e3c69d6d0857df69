"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os

import pytest

from quire.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=4, shuffle_partitions=4)


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def pages_frame(spark, docs: dict[int, list[str]]):
    """A page table from {doc_id: [page texts]}."""
    rows = [(doc, i, len(texts), t) for doc, texts in docs.items() for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_id long, page_index int, page_count int, text string")
