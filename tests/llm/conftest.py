from __future__ import annotations

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    """Return the path to a 1,000-document dataset with enough labelled documents for training."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))
