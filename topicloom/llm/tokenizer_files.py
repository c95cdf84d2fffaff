"""Load tokenizer definitions on the driver and broadcast them to the executors."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

from topicloom.llm.kernels.pretokens import StagedTokenizer

MAX_DEFINITION_BYTES = 64 << 20


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], filename))


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Validate a ``tokenizers`` JSON file and broadcast its contents, so executors do not need the file."""
    if Path(path).stat().st_size > MAX_DEFINITION_BYTES:
        raise ValueError(f"{path} is larger than {MAX_DEFINITION_BYTES:,} bytes")
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    StagedTokenizer(tokenizer_json).check()
    return spark.sparkContext.broadcast(tokenizer_json)
