"""Tests for how the trainers partition a large corpus into tasks and blocks."""

import pyarrow as pa

from topicloom.operators import gibbs, segments
from topicloom.operators.model import EncodedCorpus


def make_encoded_corpus(spark, lengths, n_tokens=None):
    rows = [(doc_id, [0] * length, length) for doc_id, length in enumerate(lengths)]
    bags_df = spark.createDataFrame(
        rows, "doc_id bigint, term_ids array<int>, n_tokens int"
    )
    return EncodedCorpus(
        pa.table({"term_id": [0], "term": ["word"]}), bags_df, n_tokens or sum(lengths)
    )


def test_task_count_rounds_up_to_multiple_of_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        segments.training_tasks(
            spark.range(1), (cores + 1) * segments.MAX_TOKENS_PER_TASK, 1
        )
        == 2 * cores
    )
    assert segments.training_tasks(spark.range(1), 3, 1) == 3


def test_longest_documents_are_packed_into_the_same_block(spark, monkeypatch):
    monkeypatch.setattr(gibbs, "training_tasks", lambda *_: 1)
    monkeypatch.setattr(gibbs, "BLOCK_TOKENS", 100)
    with gibbs.start_sampler(
        segments.chunk_corpus(make_encoded_corpus(spark, [5] * 10 + [50, 60]))
    ) as sampler:
        steps_df = sampler._blocks.export(
            lambda block: pa.record_batch({"n": [len(block.widths)]}), "n bigint"
        )
        assert sorted(row.n for row in steps_df.collect()) == [5, 60]
