"""Tests for the default limits of the built-in queries, using a corpus with ties at every cutoff."""

from itertools import islice, product
from string import ascii_lowercase

import pytest

from tests.support import write_data_folder
from topicloom.plans import preprocessing, training

WORDS = [
    "q" + "".join(letters)
    for letters in islice(product(ascii_lowercase, repeat=4), 21_000)
]
# IDs are descending and every tenth motion is empty. The fixture appends a motion containing every word once.
MOTIONS = [
    (3 * (6_000 - index), "zebra" if index % 10 else "") for index in range(6_000)
]
ALL_WORDS_DOC_ID = 10**6


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    rows = [
        (doc_id, str(doc_id), text)
        for doc_id, text in [*MOTIONS, (ALL_WORDS_DOC_ID, " ".join(reversed(WORDS)))]
    ]
    return write_data_folder(tmp_path_factory.mktemp("crowded"), {"motions": rows})


def collect_column(df, name):
    return df.toArrow()[name].to_pylist()


def test_vocabulary_is_limited_to_5000_terms(spark, crowded_dir):
    assert collect_column(
        preprocessing.build_vocabulary(spark, crowded_dir).orderBy("term_id"), "term"
    ) == ["zebra", *WORDS[:4_999]]


def test_large_vocabulary_is_limited_to_20000_terms(spark, crowded_dir):
    assert set(
        collect_column(training.large_vocabulary_topics(spark, crowded_dir), "term")
    ) == {"zebra", *WORDS[:19_999]}


def test_word_cloud_is_limited_to_5000_terms(spark, crowded_dir):
    cloud_df = preprocessing.motion_cloud_weights(spark, crowded_dir).filter(
        f"doc_id = {ALL_WORDS_DOC_ID}"
    )
    assert sorted(collect_column(cloud_df, "term")) == WORDS[:5_000]


def test_gibbs_trial_subset_takes_first_3000_non_empty_motions(spark, crowded_dir):
    expected = sorted(doc_id for doc_id, text in MOTIONS if text)[:3_000]
    assert (
        sorted(
            collect_column(
                preprocessing.gibbs_trial_subset(spark, crowded_dir), "doc_id"
            )
        )
        == expected
    )


def test_em_trial_subset_takes_first_4500_motions_then_drops_empty_ones(
    spark, crowded_dir
):
    expected = [doc_id for doc_id, text in sorted(MOTIONS)[:4_500] if text]
    assert (
        sorted(
            collect_column(preprocessing.em_trial_subset(spark, crowded_dir), "doc_id")
        )
        == expected
    )
