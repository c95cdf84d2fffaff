from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests import awkward_data
from tests.support import generate_themed_texts, utc, write_data_folder
from topicloom.runtime.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[4]",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a large UTC offset so that any dependence on the session time zone changes the results.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        # The suite runs hundreds of tiny queries, which are faster with minimal UI history and only the C1 JIT compiler.
        "spark.sql.ui.retainedExecutions": "10",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("topicloom-tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("awkward"), awkward_data.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("empty"),
        {"topic_lists": awkward_data.TABLES["topic_lists"]},
    )


@pytest.fixture(scope="session")
def themed_words() -> list[list[str]]:
    return generate_themed_texts(themes=10, documents=300)


@pytest.fixture(scope="session")
def themed_dir(tmp_path_factory, themed_words) -> str:
    texts = list(enumerate(map(" ".join, themed_words)))
    timestamp = utc(2013, 1, 1)
    tables = {
        "motions": [
            (i, f"{i}.xml", text, 1, utc(2001 + i % 3, 5, 1) if i else None, timestamp)
            for i, text in texts
        ],
        "motion_files": [
            (i, f"{i}.xml", f"<CONTENT>{text}</CONTENT>", timestamp, timestamp)
            for i, text in texts
        ],
        "documents": [(i, text, "en") for i, text in texts],
    }
    return write_data_folder(tmp_path_factory.mktemp("themed"), tables)
