"""Tests that Arrow batches sent to Python workers are size-limited, even without the recommended session config."""

import pyarrow as pa
import pytest

from topicloom.operators import cooccurrence, online
from topicloom.operators.model import EncodedCorpus
from topicloom.plans.catalog import QUERIES

SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
MOST_BYTES = 5 << 20


@pytest.fixture
def plain_spark(spark):
    original_value = spark.conf.get(SETTING)
    spark.conf.unset(SETTING)
    yield spark
    spark.conf.set(SETTING, original_value)


def measure_max_batch_bytes(spark):
    """Return the size in bytes of the largest batch a worker gets from a 20 MB partition under the current config."""
    df = spark.range(2_000, numPartitions=1).selectExpr("repeat('x', 10000) AS text")
    sizes_df = df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n bigint",
    )
    return max(row.n for row in sizes_df.collect())


def test_inference_limits_batch_size(plain_spark, awkward_dir):
    QUERIES["infer_motion_topics"](plain_spark, awkward_dir)
    assert measure_max_batch_bytes(plain_spark) < MOST_BYTES


def test_user_configured_batch_limit_is_preserved(plain_spark, awkward_dir):
    plain_spark.conf.set(SETTING, "12345")
    QUERIES["infer_motion_topics"](plain_spark, awkward_dir)
    assert plain_spark.conf.get(SETTING) == "12345"


def test_random_initialization_limits_batch_size(plain_spark, awkward_dir):
    QUERIES["init_topic_assignments"](plain_spark, awkward_dir)
    assert measure_max_batch_bytes(plain_spark) < MOST_BYTES


def make_encoded_corpus(spark, n_docs=2):
    bags = spark.range(n_docs).selectExpr(
        "id AS doc_id", "array(0, 1) AS term_ids", "2 AS n_tokens"
    )
    return EncodedCorpus(
        pa.table({"term_id": [0, 1], "term": ["one", "two"], "n": [n_docs] * 2}),
        bags,
        2 * n_docs,
    )


@pytest.mark.parametrize("copies", [127, 70_000])
def test_pair_counts_limits_batch_size_and_does_not_overflow(plain_spark, copies):
    assert cooccurrence.pair_counts(
        make_encoded_corpus(plain_spark, copies)
    ).collect() == [(0, 1, copies)]
    assert measure_max_batch_bytes(plain_spark) < MOST_BYTES


def test_mini_batch_training_limits_batch_size(plain_spark):
    online.fit_online(make_encoded_corpus(plain_spark), batches=1, passes=1)
    assert measure_max_batch_bytes(plain_spark) < MOST_BYTES
