"""Check that every query with an exact result matches its reference SQL on sample, edge-case and empty data."""

from importlib.resources import files

import pytest

from tests.support import assert_same_rows, run_side_by_side, run_sql
from topicloom.plans.catalog import QUERIES
from topicloom.plans.sql import load_sql

SQL_STATEMENT_NAMES = {
    file.stem
    for file in files("topicloom.plans.sql").iterdir()
    if file.suffix == ".sql"
}
STATEMENT_BY_QUERY = {name: name for name in QUERIES if name in SQL_STATEMENT_NAMES} | {
    "stream_ingest_motions": "current_motion_texts",
    "stream_revised_term_counts": "current_term_counts",
    "stream_vocabulary": "build_vocabulary",
    "stream_monthly_top_terms": "monthly_top_terms",
    "stream_coherence_monitor": "monitored_coherence",
    "stream_topic_tagging": "leading_motion_topics",
}


@pytest.fixture(scope="module")
def results(spark, request):
    selected = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_matches_sql
    ]
    cases = [
        (params["name"], request.getfixturevalue(params["folder"]))
        for params in selected
    ]
    with run_side_by_side(spark, cases) as futures:
        yield futures


def test_every_sql_statement_maps_to_a_query():
    assert set(STATEMENT_BY_QUERY.values()) == SQL_STATEMENT_NAMES


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir", "empty_dir"])
@pytest.mark.parametrize("name", STATEMENT_BY_QUERY)
def test_query_matches_sql(results, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        results[name, data_dir].result(),
        run_sql(data_dir, load_sql(STATEMENT_BY_QUERY[name])),
    )
