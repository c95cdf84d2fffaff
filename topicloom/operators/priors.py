"""Estimate per-topic Dirichlet priors for document mixtures from a sampler's state."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from topicloom.kernels.dirichlet import fit_priors
from topicloom.operators.assignments import topic_histograms
from topicloom.runtime.iteration import MAX_MODEL_CELLS
from topicloom.runtime.sizing import collect_bounded


def estimate_priors(tokens: DataFrame, n_topics: int) -> DataFrame:
    """Return ``(topic, n_docs, alpha)`` for each non-empty topic, maximizing the Dirichlet-multinomial likelihood.

    The likelihood depends only on how many documents have each count, which Spark computes in one
    pass. N tokens allow at most sqrt(2N) distinct counts per topic, so the histogram is small.
    """
    counts = topic_histograms(tokens, ["doc_id"], n_topics).selectExpr(
        "posexplode(array_append(counts, n_tokens)) AS (topic, n)"
    )
    histogram = collect_bounded(
        counts.filter("n > 0").groupBy("topic", "n").agg(expr("count(*) AS documents")),
        MAX_MODEL_CELLS,
        "The histogram of topic counts",
    ).sort_by([("topic", "ascending"), ("n", "ascending")])

    topic_ids, topic_indices = np.unique(
        histogram["topic"].to_numpy(), return_inverse=True
    )
    doc_counts = histogram["documents"].to_numpy()
    alphas = (
        fit_priors(topic_indices, histogram["n"].to_numpy(), doc_counts)
        if len(topic_ids)
        else np.empty(0)
    )
    n_docs = np.bincount(topic_indices, doc_counts).astype(np.int64)
    return tokens.sparkSession.createDataFrame(
        pa.table({"topic": topic_ids[:-1], "n_docs": n_docs[:-1], "alpha": alphas})
    )
