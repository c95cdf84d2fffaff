"""Tests for the batch jobs: outputs, validation and crash recovery."""

import ast
import dataclasses
from pathlib import Path

import pytest

from tests.awkward_data import BOM, MOTIONS, TABLES
from topicloom import cli
from topicloom.jobs.publishing import publish_reports
from topicloom.sources.tables import read_lexicon, read_saved_run, get_table_path


class SimulatedCrash(BaseException):
    """Simulates a killed process by aborting a job without letting it clean up."""


def stop(*_, **__):
    raise SimulatedCrash


def read_report_lines(folder):
    (part_file,) = Path(folder).glob("part-*")
    return [ast.literal_eval(line) for line in part_file.read_text().splitlines()]


@pytest.fixture
def drop_folder(tmp_path):
    files = {
        "b (1) 100%.xml": f"{BOM}<DOC>\r\n<CONTENT>Peace treaties, peace treaty</CONTENT>\r",
        "a.xml": "<CONTENT>Trade and markets; the café market</CONTENT>",
        "index.xml": "<INDEX/>",
        "notes.txt": "<CONTENT>skipped</CONTENT>",
        "upper.XML": "<CONTENT>skipped</CONTENT>",
        "folder.xml/inner.xml": "<CONTENT>skipped</CONTENT>",
        "year=2012/old.xml": "<CONTENT>skipped</CONTENT>",
    }
    for name, content in files.items():
        (tmp_path / "drop" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "drop" / name).write_bytes(content.encode())
    return tmp_path / "drop"


@pytest.mark.parametrize("command", [["gibbs", "--sweeps=2"], ["em", "--iterations=2"]])
def test_topic_commands_write_both_reports_and_never_overwrite(
    spark, awkward_dir, tmp_path, command
):
    corpus_path = get_table_path(awkward_dir, "motions")
    topics_dir = str(tmp_path / "topics")
    scores_dir = str(tmp_path / "scores")
    cli.main([*command, "--topics=12", corpus_path, topics_dir, scores_dir])

    assert [topic for topic, _ in read_report_lines(topics_dir)] == list(range(12))
    assert "ox" in {
        term for _, terms in read_report_lines(topics_dir) for term in terms
    }
    assert [label for label, _ in read_report_lines(scores_dir)] == [
        f"Topic #{topic}" for topic in range(12)
    ]
    assert all(isinstance(score, float) for _, score in read_report_lines(scores_dir))

    with pytest.raises(SystemExit, match="Refusing to overwrite .* stops between"):
        cli.main([*command, corpus_path, str(tmp_path / "other"), scores_dir])
    assert not (tmp_path / "other").exists()


def test_wordnet_command_builds_lexicon(spark, awkward_dir, tmp_path):
    # Synthetic entries in the WordNet index and exception file formats.
    (tmp_path / "index.noun").write_text(
        "  1 leave this notice\naxe n 1 0 1 0 01  \nleaf n 1 0 1 0 02  \n"
    )
    (tmp_path / "noun.exc").write_text("axes axis axe\n")
    cli.main(["wordnet", str(tmp_path), str(tmp_path / "tables")])

    lexicon = read_lexicon(spark, str(tmp_path / "tables"))
    assert dict(lexicon.rewrites.collect()) == {
        "axes": "axe",
        "leafs": "leaf",
        "leaves": "leaf",
    }
    assert {"the", "doesn", "whereas"} <= lexicon.inline_stop_words


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("ingest {data}/motion_files.parquet {out} --spaced", "corpus"),
        (
            "merge {data}/motions.parquet {data}/motion_files.parquet {out}",
            "version-00000001/corpus",
        ),
        ("audit {data}/motion_files.parquet {out}/rejects", "rejects"),
        (
            "study {data}/motion_files.parquet {out} --lexicon {data} --sweeps 0 --iterations 0",
            "quarantine",
        ),
        ("resume {data} {out} --sweeps 21", "version-00000021/run_tokens.parquet"),
        ("publish {data} {out}/topics {out}/scores", "scores"),
        ("stream vocabulary {data} {out}", "dictionary/version-00000000"),
        (
            "train-phrases {data}/motions.parquet {out} --sweeps 1 --max-terms 2 --threshold 1",
            "phrases",
        ),
        ("train-hdp {data}/motions.parquet {out} --sweeps 2", "history"),
        (
            "refresh {data} {data}/motions.parquet {out} --sweeps 1",
            "version-00000021/published/topics",
        ),
        ("split-words {data}/motions.parquet {out}/texts --any-script", "texts"),
    ],
)
def test_each_command_writes_its_output(spark, awkward_dir, tmp_path, command, written):
    cli.main(
        [arg.format(data=awkward_dir, out=tmp_path / "out") for arg in command.split()]
    )
    assert list((tmp_path / "out" / written).glob("part-*"))


def test_fold_in_infers_topics_for_streamed_files_with_large_model(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / ".new.xml").write_text("<CONTENT>trade and peace")
    cli.main(["stream", "folder", f"{tmp_path}/drop", f"{tmp_path}/live"])
    spark.read.parquet(f"{tmp_path}/live/texts/*").selectExpr(
        "7L AS doc_id", "text"
    ).write.parquet(f"{tmp_path}/new")
    cli.main(
        [
            "train-large",
            get_table_path(awkward_dir, "motions"),
            f"{tmp_path}/run",
            "--sweeps=1",
        ]
    )
    cli.main(
        [
            "fold-in",
            f"{tmp_path}/run",
            f"{tmp_path}/new",
            f"{tmp_path}/mixes",
            "--sweeps=1",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/mixes").groupBy("doc_id").sum(
        "n", "share"
    ).collect() == [(7, 2, 1)]


def test_query_command_writes_the_result(spark, awkward_dir, tmp_path):
    cli.main(
        ["query", "tokenize_motions", awkward_dir, "--output", str(tmp_path / "tokens")]
    )
    assert spark.read.parquet(str(tmp_path / "tokens")).count() == len(MOTIONS)


def test_published_scores_keep_full_precision(spark, awkward_dir, tmp_path):
    run = read_saved_run(spark, awkward_dir)
    output_dirs = (str(tmp_path / "topics"), str(tmp_path / "scores"))
    published = sorted(publish_reports(run, *output_dirs).collect())
    assert read_report_lines(output_dirs[1]) == [
        (row.score_label, row.coherence) for row in published
    ]
    with pytest.raises(FileExistsError):
        publish_reports(run, *output_dirs)
