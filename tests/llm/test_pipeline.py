from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, create_df, random_text
from topicloom.llm.queries import PACKING_TOKENIZER
from topicloom.llm.tokenizer_files import tokenizer_path


def write_input_folder(
    spark,
    folder: Path,
    documents: list[tuple],
    high_quality_ids: list[int],
    benchmark_texts: list[str | None],
) -> str:
    extra_columns = {
        "lang": lit(None).cast("string"),
        "n_chars": length("text").cast("bigint"),
        "kept": lit("mine"),
    }
    tables = {
        "documents": create_df(spark, documents).withColumns(extra_columns),
        "labels": create_df(
            spark,
            [*((doc_id, 1) for doc_id in high_quality_ids), (None, None)],
            "doc_id bigint, quality int",
        ),
        "benchmark": create_df(
            spark, enumerate(benchmark_texts), "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory) -> str:
    """Write an input folder of edge cases. The last text is longer than a block and ends with a benchmark item."""
    rng = random.Random(3)
    duplicate_text = random_text(rng, 80)
    null_id_text = random_text(rng, 80)
    long_text = random_text(rng, 800_000)
    documents = [
        (1, duplicate_text),
        (1, duplicate_text),
        (None, null_id_text),
        (2, None),
        (3, ""),
        (4, long_text),
    ]
    return write_input_folder(
        spark, tmp_path_factory.mktemp("odd"), documents, [1, 4], [long_text[-200:]]
    )


@pytest.fixture
def seen(monkeypatch) -> dict[str, list]:
    """Capture each stage's input rows during a pipeline run, keyed by stage name."""
    stage_inputs = {}

    def spy_on_stage(name, stage):
        return name, lambda spark, df, folder: stage_inputs.update(
            {name: df.collect()}
        ) or stage(spark, df, folder)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    return stage_inputs


def test_each_stage_removes_only_its_target_data(spark, tmp_path, seen):
    rng = random.Random(1)
    clean_texts = {
        doc_id: random_text(rng, 4000 if doc_id == 0 else 80) for doc_id in range(20)
    }
    question = random_text(rng, 14)
    documents = [
        (i, text + f"\nCopyright {2000 + i} by the authors" * (i >= 10))
        for i, text in clean_texts.items()
    ]
    low_quality = [
        (100, "$$$ ".join(clean_texts[3].upper().split())),
        (101, None),
        (None, ""),
        (103, EDGE_CASE_TEXTS[-2]),
    ]
    duplicates = [
        (1, clean_texts[1]),
        (200, clean_texts[1]),
        (201, clean_texts[2] + " appendix"),
        (None, clean_texts[4]),
    ]
    contaminated = (
        300,
        f"{random_text(rng, 40)} {question.upper()}. {random_text(rng, 40)}",
    )
    folder = write_input_folder(
        spark,
        tmp_path,
        [*documents, *low_quality, *duplicates, contaminated],
        [*clean_texts, 300],
        [question, None],
    )

    packed_rows = corpus_pipeline.run(spark, folder).orderBy("piece").collect()

    ids_per_stage = [{row.doc_id for row in rows} for rows in seen.values()]
    assert [
        before - after for before, after in zip(ids_per_stage, ids_per_stage[1:])
    ] == [{100, 101, 103}, set(), {200, 201, None}, {300}]
    assert all(
        list(rows[0].asDict()) == ["doc_id", "text", "lang", "n_chars", "kept"]
        for rows in seen.values()
    )
    expected_texts = clean_texts | {10: documents[10][1]}
    assert sorted(seen["best_fit_packing"]) == [
        (i, text, None, len(text), "mine") for i, text in expected_texts.items()
    ]

    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    for doc_id, text in expected_texts.items():
        token_ids = np.frombuffer(
            b"".join(row.ids for row in packed_rows if row.doc_id == doc_id), "<u4"
        ).tolist()
        assert token_ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_keeps_one_near_duplicate_intact_and_removes_shared_footers(spark):
    rng = random.Random(2)
    footer = "All rights reserved by the authors"
    article = [random_text(rng, 41).split() for _ in range(5)]

    def make_near_duplicate(index):
        edited_lines = [*map(list, article)]
        edited_lines[index % 5][10 + index] = "changed"
        return "\n".join(map(" ".join, edited_lines))

    bodies = [random_text(rng, 60) for _ in range(5)] + [
        make_near_duplicate(i) for i in range(9)
    ]
    documents_df = create_df(
        spark, [(doc_id, f"{body}\n{footer}") for doc_id, body in enumerate(bodies)]
    )
    deduplicated_df = corpus_pipeline.remove_near_duplicates(
        spark, corpus_pipeline.remove_boilerplate(spark, documents_df, ""), ""
    )
    assert sorted(deduplicated_df.collect()) == [
        (0, f"{bodies[0]}\n{footer}"),
        *[*enumerate(bodies)][1:6],
    ]


@pytest.mark.parametrize(
    ("stage", "kept_ids"),
    [
        ("quality_rules", [None, 1, 1, 4]),
        ("line_dedup", [None, 1, 1, 2, 3, 4]),
        ("ngram_jaccard_join", [None, 1, 2, 3, 4]),
        ("benchmark_decontamination", [None, 1, 1, 2, 3]),
        ("best_fit_packing", [None, 1, 1, 2, 3, 4]),
    ],
)
def test_stage_handles_nulls_long_texts_duplicate_rows_and_column_name_collisions(
    spark, odd_folder, stage, kept_ids
):
    documents_df = spark.read.parquet(f"{odd_folder}/documents.parquet")
    documents_df = documents_df.selectExpr(
        "*",
        "map(1, 2) AS row",
        "NULL AS identity",
        "1 AS dropped",
        "0 AS matches",
        "-1 AS length",
    )
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, documents_df, odd_folder)
    per_document_df = (
        result_df.filter("piece = 0") if stage == "best_fit_packing" else result_df
    )
    assert Counter(
        row.doc_id for row in per_document_df.select("doc_id").collect()
    ) == Counter(kept_ids)
    assert stage == "best_fit_packing" or result_df.dtypes == documents_df.dtypes


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_folder(spark, tmp_path, [], [], [])
        ).collect()
        == []
    )
