"""Expectation-maximization guided by prior knowledge: frozen topics or seed words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from topicloom.kernels import ragged
from topicloom.operators.em import ITERATIONS, EmSettings, resume_em, start_em
from topicloom.operators.lexicon import Lexicon
from topicloom.operators.model import PRIOR, EncodedCorpus, TopicModel
from topicloom.operators.segments import segment_corpus
from topicloom.operators.vocabulary import (
    VOCABULARY_SIZE,
    Vocabulary,
    bag_of_words,
    build_vocabulary,
)
from topicloom.operators.word_lists import WordLists
from topicloom.runtime.iteration import MAX_MODEL_CELLS
from topicloom.runtime.sizing import collect_bounded


def extend_model(
    model: TopicModel,
    corpus: DataFrame,
    lexicon: Lexicon,
    new_topics: int = 2,
    vocabulary_size: int = VOCABULARY_SIZE,
    iterations: int = ITERATIONS,
) -> TopicModel:
    """Learn ``new_topics`` additional topics from a corpus while keeping the topics of ``model`` frozen.

    Terms in the corpus vocabulary that the model lacks are appended to its terms and flagged
    ``is_new_term``. The result holds the corpus's expected token counts for all topics, existing ones first.
    """
    corpus_terms = build_vocabulary(corpus, lexicon, vocabulary_size).fetch()["term"]
    new_terms = corpus_terms.filter(
        pc.invert(pc.is_in(corpus_terms, model.terms["term"]))
    )
    all_terms = pa.chunked_array(
        [*model.terms["term"].chunks, *new_terms.chunks], pa.string()
    )
    term_ids = np.arange(len(all_terms), dtype=np.int32)
    terms = pa.table(
        {
            "term_id": term_ids,
            "term": all_terms,
            "is_new_term": term_ids >= model.terms.num_rows,
        }
    )
    encoded = EncodedCorpus.of_bags(
        terms, bag_of_words(corpus, lexicon.codebook(terms))
    )

    frozen_weights = np.pad(model.weights, [(0, 0), (0, len(new_terms))])
    settings = EmSettings(
        len(frozen_weights) + new_topics, alpha=1 + PRIOR, beta=1 + PRIOR
    )
    with start_em(segment_corpus(encoded), settings) as trainer:
        trainer.run(
            iterations,
            steer=lambda counts: np.vstack(
                [frozen_weights, counts[len(frozen_weights) :]]
            ),
        )
        return TopicModel(terms, trainer.term_counts())


def fit_seeded_topics(
    corpus: EncodedCorpus, word_lists: WordLists, iterations: int = ITERATIONS
) -> DataFrame:
    """Fit one topic per distinct set of in-vocabulary seed terms and return ``(list_id, term, is_seed, weight)``.

    Lists with the same seeds are deduplicated to the lowest ``list_id``. A seed's prior in its topic is
    boosted by its corpus frequency (Lu et al., 2011). Counts start at zero, so the fit is deterministic.
    """
    spark = corpus.bags.sparkSession
    n_terms = corpus.terms.num_rows
    seed_terms = Vocabulary.from_arrow(spark, corpus.terms).encode(word_lists.ranked())
    seeds_by_list = seed_terms.groupBy("list_id").agg(
        expr("sort_array(collect_list(term_id)) AS seeds")
    )
    distinct_seed_sets = seeds_by_list.groupBy("seeds").agg(
        expr("min(list_id) AS list_id")
    )
    topics = collect_bounded(
        distinct_seed_sets,
        MAX_MODEL_CELLS // max(n_terms, 1),
        "The list of seeded topics",
    ).sort_by("list_id")
    if not topics.num_rows:
        return spark.createDataFrame(
            [], "list_id bigint, term string, is_seed boolean, weight double"
        )

    seeds, lengths = ragged.from_arrow(topics["seeds"].combine_chunks())
    boost = (
        ragged.crosstab(ragged.parent_indices(lengths), seeds, (len(lengths), n_terms))
        * corpus.terms["n"].to_numpy()
    )
    settings = EmSettings(topics.num_rows, beta=1 + PRIOR)
    with resume_em(
        segment_corpus(corpus), settings, np.zeros(boost.shape), mixes=None
    ) as trainer:
        trainer.run(iterations, steer=lambda counts: counts + boost)
        topic_terms = TopicModel(corpus.terms, trainer.term_counts()).topic_terms(spark)
    topic_lookup = spark.createDataFrame(
        topics.append_column("topic", [np.arange(topics.num_rows)])
    )
    return topic_terms.join(broadcast(topic_lookup), "topic").selectExpr(
        "list_id", "term", "array_contains(seeds, term_id) AS is_seed", "weight"
    )
