"""The command line: one subcommand per job, and ``query`` for the ready-made queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from topicloom.functions.text import ANY_LETTER
from topicloom.jobs import ingest, large_model, publishing, refresh, training
from topicloom.kernels.gibbs import Chain
from topicloom.kernels.hdp import HdpSettings
from topicloom.operators import hdp
from topicloom.operators.em import ITERATIONS, EmSettings, fit_em, fit_em_mllib
from topicloom.operators.evaluation import MEASURES
from topicloom.operators.gibbs import SWEEPS
from topicloom.operators.lexicon import Lexicon
from topicloom.operators.likelihood import overall_fit
from topicloom.operators.model import SEED, TOPICS, encode_corpus
from topicloom.operators.phrases import PhraseRules
from topicloom.operators.vocabulary import VOCABULARY_SIZE
from topicloom.operators.word_splitting import WordRules, repair_texts
from topicloom.plans.catalog import QUERIES
from topicloom.runtime.session import build_session
from topicloom.sources.tables import (
    read_corpus,
    read_lexicon,
    read_motion_texts,
    read_saved_run,
)
from topicloom.sources.wordnet import import_wordnet
from topicloom.streaming.catalog import STREAMS

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

_SOURCE_HELP = (
    "a folder of XML files, or a table of deliveries whose name ends in .parquet"
)
_CORPUS_HELP = "a Parquet table with doc_id and text"
_RUN_HELP = "the folder in which the run is kept"
_MODEL_HELP = "a new folder for the model and its reports"
_SAVED_HELP = "a kept run, or a data folder with a stopped sampler"
_DATA_HELP = "the folder that holds the Parquet tables"


def _lexicon(spark: SparkSession, args: Arguments) -> Lexicon | None:
    return read_lexicon(spark, args.lexicon) if args.lexicon else None


def _corpus_options(spark: SparkSession, args: Arguments) -> dict:
    names = (
        "vocabulary_size",
        "measure",
        "trial_documents",
        "keep",
        "sweeps",
        "iterations",
    )
    return {"lexicon": _lexicon(spark, args), **_get_provided_options(args, *names)}


def _get_provided_options(args: Arguments, *names: str) -> dict:
    return {
        name: value
        for name in names
        if (value := getattr(args, name, None)) is not None
    }


def _wordnet(spark: SparkSession, args: Arguments) -> None:
    """Build the stop list and noun tables from a WordNet dictionary folder."""
    import_wordnet(spark, args.dictionary, args.target)


def _ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Turn XML files into a saved, numbered corpus of plain texts."""
    return (
        ingest.ingest(spark, args.source, args.target, spaced=args.spaced)
        .groupBy("rule")
        .count()
    )


def _merge(spark: SparkSession, args: Arguments) -> DataFrame:
    """Upsert new and revised files into a new version of a corpus."""
    return (
        ingest.merge(spark, args.corpus, args.source, args.target, spaced=args.spaced)
        .groupBy("action")
        .count()
    )


def _audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Account for every delivery, and write the rejected ones with their reasons."""
    return ingest.audit(spark, args.source, args.target)


def _gibbs(spark: SparkSession, args: Arguments) -> DataFrame:
    """Find and score a corpus's topics by Gibbs sampling."""
    chain = Chain(args.topics, args.alpha, args.beta, args.seed)
    paths = args.corpus, args.topics_dir, args.scores_dir
    return training.gibbs_job(
        spark, *paths, chain=chain, **_corpus_options(spark, args)
    )


def _em(spark: SparkSession, args: Arguments) -> DataFrame:
    """Find and score a corpus's topics by expectation-maximization."""
    settings = EmSettings(args.topics, args.alpha, args.beta, args.seed)
    fit = fit_em_mllib if args.mllib else fit_em
    paths = args.corpus, args.topics_dir, args.scores_dir
    return training.em_job(
        spark, *paths, settings=settings, fit=fit, **_corpus_options(spark, args)
    )


def _train_gibbs(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train the sampler and keep its state, model, mixes, labels and reports. Carries on after a stop."""
    chain = Chain(args.topics, args.alpha, args.beta, args.seed)
    return training.train_gibbs_run(
        spark, args.corpus, args.target, chain=chain, **_corpus_options(spark, args)
    )


def _train_em(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train by expectation-maximization and keep the model, mixes, labels and reports. Carries on after a stop."""
    settings = EmSettings(args.topics, args.alpha, args.beta, args.seed)
    return training.train_em_model(
        spark,
        args.corpus,
        args.target,
        settings=settings,
        **_corpus_options(spark, args),
    )


def _train_large(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train and keep a model too large for one process, such as 1,000 topics. Carries on after a stop."""
    chain = Chain(args.topics, args.alpha, args.beta, args.seed)
    return large_model.train_large_model(
        spark, args.corpus, args.target, chain=chain, **_corpus_options(spark, args)
    )


def _fold_in(spark: SparkSession, args: Arguments) -> None:
    """Write the topic mixes of new documents under a large model."""
    large_model.fold_in(
        read_corpus(spark, args.corpus), args.run, args.sweeps
    ).write.parquet(args.target)


def _evaluate_large(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write how well a large model predicts one half of each new document from the other, and show the total."""
    large_model.heldout_fit(
        read_corpus(spark, args.corpus), args.run, args.sweeps
    ).write.parquet(args.target)
    return overall_fit(spark.read.parquet(args.target))


def _train_phrases(spark: SparkSession, args: Arguments) -> DataFrame:
    """Learn a corpus's phrases, and find and score topics of words and phrases."""
    chain = Chain(args.topics, args.alpha, args.beta, args.seed)
    rules = PhraseRules(args.max_terms, args.threshold)
    paths = args.corpus, args.target
    return training.phrase_job(
        spark, *paths, chain=chain, rules=rules, **_corpus_options(spark, args)
    )


def _train_hdp(spark: SparkSession, args: Arguments) -> DataFrame:
    """Find and score a corpus's topics without being told how many there are."""
    settings = HdpSettings(args.alpha, args.gamma, args.beta, args.seed)
    return training.hdp_job(
        spark,
        args.corpus,
        args.target,
        settings=settings,
        **_corpus_options(spark, args),
    )


def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Bring a kept sampler run up to date with a revised corpus, keeping its topics recognizable."""
    return refresh.refresh_run(
        spark,
        args.run,
        args.corpus,
        args.target,
        **_get_provided_options(args, "vocabulary_size", "sweeps"),
    )


def _split_words(spark: SparkSession, args: Arguments) -> None:
    """Write a copy of a corpus as lower-case words, with fused ones split."""
    rules = WordRules(ANY_LETTER, min_letters=1) if args.any_script else WordRules()
    repair_texts(read_corpus(spark, args.corpus), rules).write.parquet(args.target)


def _pairs(spark: SparkSession, args: Arguments) -> None:
    """Store a data folder's pair counts in it, so that candidate topics can be scored without the corpus."""
    corpus = encode_corpus(
        read_motion_texts(spark, args.data_dir), read_lexicon(spark, args.data_dir)
    )
    publishing.write_cooccurrence(corpus, f"{args.data_dir}/cooccurrence")


def _study(spark: SparkSession, args: Arguments) -> DataFrame:
    """Go from XML files to the scored topics of both trainers."""
    lexicon = _lexicon(spark, args)
    return training.study(
        spark,
        args.source,
        args.target,
        lexicon,
        sweeps=args.sweeps,
        iterations=args.iterations,
    )


def _resume(spark: SparkSession, args: Arguments) -> DataFrame:
    """Finish a stopped sampler's remaining sweeps."""
    tokens = training.resume(
        read_saved_run(spark, args.data_dir), args.target, sweeps=args.sweeps
    )
    return tokens.groupBy("topic").count()


def _publish(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a saved model's topics and scores as the two text reports."""
    return publishing.publish_reports(
        read_saved_run(spark, args.data_dir), args.topics_dir, args.scores_dir
    )


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job. Started again on the same target, it carries on where it stopped."""
    options = _get_provided_options(args, "run")
    if (
        misplaced := options.keys()
        - inspect.signature(STREAMS[args.name]).parameters.keys()
    ):
        raise SystemExit(f"The stream {args.name} takes no --{min(misplaced)}")
    job, stream = STREAMS[args.name](spark, args.data_dir, args.target, **options)
    if args.every:
        job.follow(stream, args.every)
    else:
        job.catch_up(stream)


def _query(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Run a ready-made query, and show its first rows or write all of them."""
    result = QUERIES[args.name](spark, args.data_dir)
    return result.write.parquet(args.output) if args.output else result


def build_parser() -> argparse.ArgumentParser:
    """The parser for all subcommands. Each stores the function that runs it as ``command``."""
    parser = argparse.ArgumentParser(
        prog="topicloom", description="Find and score the topics of a text corpus."
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Command, /, **positionals: str) -> argparse.ArgumentParser:
        summary = inspect.getdoc(run)
        command = subcommands.add_parser(
            run.__name__.lstrip("_").replace("_", "-"),
            help=summary,
            description=summary,
        )
        command.set_defaults(command=run)
        for name, meaning in positionals.items():
            command.add_argument(name, help=meaning)
        return command

    add(
        _wordnet,
        dictionary="the folder of index.noun and noun.exc",
        target="a new folder to pass as --lexicon",
    )
    for command in (
        add(
            _ingest, source=_SOURCE_HELP, target="where to put corpus/ and quarantine/"
        ),
        add(
            _merge,
            corpus="the corpus to start from",
            source=_SOURCE_HELP,
            target="where the versions are kept",
        ),
    ):
        command.add_argument(
            "--spaced",
            action="store_true",
            help="leave a space where markup was, so no words fuse",
        )
    add(_audit, source=_SOURCE_HELP, target="a new folder for the rejected deliveries")

    reports = {
        "topics_dir": "a new folder for the topics",
        "scores_dir": "a new folder for the scores",
    }
    gibbs, em = (add(run, corpus=_CORPUS_HELP, **reports) for run in (_gibbs, _em))
    study = add(
        _study,
        source=_SOURCE_HELP,
        target="where the corpus is saved, or was by an earlier run",
    )
    train_gibbs, train_em = (
        add(run, corpus=_CORPUS_HELP, target=_RUN_HELP)
        for run in (_train_gibbs, _train_em)
    )
    large = add(_train_large, corpus=_CORPUS_HELP, target=_RUN_HELP)
    phrased, learned = (
        add(run, corpus=_CORPUS_HELP, target=_MODEL_HELP)
        for run in (_train_phrases, _train_hdp)
    )
    trainers = dict.fromkeys((gibbs, train_gibbs, large, phrased), Chain())
    trainers |= {em: EmSettings(), train_em: EmSettings(), learned: HdpSettings()}
    for command in (*trainers, study):
        command.add_argument(
            "--lexicon",
            metavar="DIR",
            help="the folder of the stop list and noun tables",
        )
    for command, defaults in trainers.items():
        if command is not learned:
            command.add_argument("--topics", type=int, default=TOPICS)
        command.add_argument(
            "--alpha", type=float, default=defaults.alpha, help="the document prior"
        )
        command.add_argument(
            "--beta", type=float, default=defaults.beta, help="the topic prior"
        )
        command.add_argument("--seed", type=int, default=SEED)
        command.add_argument("--vocabulary-size", type=int, default=VOCABULARY_SIZE)
    large.set_defaults(
        topics=large_model.MANY_TOPICS,
        vocabulary_size=large_model.LARGE_VOCABULARY_SIZE,
    )
    phrased.add_argument(
        "--max-terms",
        type=int,
        default=PhraseRules.max_terms,
        help="the longest phrase",
    )
    phrased.add_argument(
        "--threshold",
        type=float,
        default=PhraseRules.threshold,
        help="in standard deviations",
    )
    learned.add_argument(
        "--gamma",
        type=float,
        default=HdpSettings.gamma,
        help="how readily topics are born",
    )
    learned.add_argument("--sweeps", type=int, default=hdp.SWEEPS)
    for command in (gibbs, em):
        command.add_argument(
            "--keep",
            metavar="DIR",
            help="also keep the run here, and carry on from it after a stop",
        )
        command.add_argument(
            "--measure",
            choices=MEASURES,
            default=MEASURES[0],
            help="how to score coherence",
        )
        command.add_argument(
            "--trial-documents",
            type=int,
            metavar="N",
            help="train on the first N documents only",
        )
    for command in (em, study, train_em):
        command.add_argument("--iterations", type=int, default=ITERATIONS)
    em.add_argument("--mllib", action="store_true", help="use Spark ML's optimizer")

    resume = add(_resume, data_dir=_SAVED_HELP, target=_RUN_HELP)
    for command in (gibbs, study, resume, train_gibbs, large, phrased):
        command.add_argument("--sweeps", type=int, default=SWEEPS)
    refreshed = add(
        _refresh,
        run=_SAVED_HELP,
        corpus="the revised corpus",
        target="the folder of the refreshed run",
    )
    refreshed.add_argument(
        "--sweeps",
        type=int,
        default=refresh.REFRESH_SWEEPS,
        help="how many further ones",
    )
    refreshed.add_argument("--vocabulary-size", type=int, default=VOCABULARY_SIZE)
    for action in (_fold_in, _evaluate_large):
        applied = add(
            action,
            run="a run kept by train-large",
            corpus=_CORPUS_HELP,
            target="a new folder for the rows",
        )
        applied.add_argument("--sweeps", type=int, default=large_model.FOLD_IN_SWEEPS)
    split = add(_split_words, corpus=_CORPUS_HELP, target="a new folder for the copy")
    split.add_argument(
        "--any-script",
        action="store_true",
        help="take all letters, and words of a single one",
    )
    add(_publish, data_dir=_SAVED_HELP, **reports)
    add(_pairs, data_dir=_DATA_HELP)

    stream = add(_stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "data_dir",
        help=f"{_DATA_HELP}; for the stream folder, a drop folder of XML files",
    )
    stream.add_argument("target", help="where the job keeps its tables and offsets")
    stream.add_argument(
        "--run",
        metavar="DIR",
        help="for tags and model: a kept run to use as the model",
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep following, e.g. '1 minute'; by default only catch up",
    )

    query = add(_query)
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(function)}" for name, function in QUERIES.items()
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    query.add_argument("data_dir", help=_DATA_HELP)
    query.add_argument(
        "--output", metavar="DIR", help="a new folder for the result as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("topicloom").setLevel(logging.INFO)
    try:
        summary = args.command(build_session(), args)
    except FileExistsError as error:
        raise SystemExit(str(error)) from error
    if summary is not None:
        summary.show(50, truncate=120)
