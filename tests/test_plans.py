"""Check physical plans for the operators and shuffles that determine whether queries scale."""

import re

import pytest

from topicloom.operators import coherence
from topicloom.plans.catalog import QUERIES
from topicloom.runtime import sizing

FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name):
        QUERIES[name](spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "fused_word_report",
        "term_occurrences",
        "motion_cloud_weights",
        "vocabulary_by_language",
        "token_topic_probabilities",
        "representative_documents",
    ],
)
def test_row_level_queries_run_in_parallel_in_the_jvm(plan_of, name):
    plan = plan_of(name)
    assert not [
        node
        for node in (*FORBIDDEN_OPERATORS, "InArrow", "SinglePartition")
        if node in plan
    ]


@pytest.mark.parametrize(
    "name",
    [
        "term_occurrences",
        "count_vectors",
        "motion_cloud_weights",
        "infer_motion_topics",
    ],
)
def test_per_document_queries_prune_columns_and_do_not_shuffle_tokens(plan_of, name):
    plan = plan_of(name)
    assert re.findall(r"ReadSchema: (\S+)", plan) == [
        "struct<doc_id:bigint,text:string>"
    ]
    assert re.findall(r" Exchange (\w+\(\w+)", plan) == ["hashpartitioning(doc_id"]
    assert plan.count("regexp_extract_all") == 1


@pytest.mark.parametrize(
    "name", ["motion_paragraphs", "extract_motion_text", "representative_documents"]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(name))


def get_shuffled_columns(df):
    """Return the input column names of each Exchange in the physical plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#", line))
        for line in re.findall(r"\(\d+\) Exchange\nInput .*", plan)
    ]


@pytest.fixture
def large_input(monkeypatch):
    """Plan queries as if the input table had enough splits for every core."""
    monkeypatch.setattr(sizing, "SPREAD_BYTES_PER_CORE", 0)


@pytest.mark.parametrize(
    "name",
    ["bag_of_words", "count_vectors", "motion_term_presence", "infer_motion_topics"],
)
def test_large_corpus_is_encoded_without_shuffle(spark, sample_dir, large_input, name):
    assert get_shuffled_columns(QUERIES[name](spark, sample_dir)) == []


@pytest.mark.parametrize(
    "name", ["build_vocabulary", "stop_word_hits", "motion_cloud_weights"]
)
def test_large_corpus_aggregations_shuffle_only_counts(
    spark, sample_dir, large_input, name
):
    exchanges = get_shuffled_columns(QUERIES[name](spark, sample_dir))
    assert exchanges and not set().union(*exchanges) & {
        "text",
        "tokens",
        "terms",
        "pos",
        "buf",
    }
