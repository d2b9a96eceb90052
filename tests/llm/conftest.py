"""Shared fixtures for the corpus tests."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import settings

settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def sample_texts(sample) -> dict[int, str]:
    table = pq.read_table(f"{sample}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
