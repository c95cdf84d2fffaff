"""Train, evaluate and monitor topic models on large text corpora with PySpark."""

import sys

from pyspark import cloudpickle

from topicloom.kernels.gibbs import Chain
from topicloom.kernels.hdp import HdpSettings
from topicloom.operators.evaluation import score_models
from topicloom.operators.gibbs import fit_gibbs
from topicloom.operators.hdp import fit_hdp
from topicloom.operators.inference import infer_mixes
from topicloom.operators.lexicon import lexicon_from_corpus
from topicloom.operators.model import TopicModel, encode_corpus
from topicloom.operators.online import fit_online
from topicloom.operators.phrases import encode_units, phrased_documents
from topicloom.operators.word_splitting import repair_texts
from topicloom.sources.tables import read_corpus, read_lexicon

__all__ = [
    "Chain",
    "HdpSettings",
    "TopicModel",
    "encode_corpus",
    "encode_units",
    "fit_gibbs",
    "fit_hdp",
    "fit_online",
    "infer_mixes",
    "lexicon_from_corpus",
    "phrased_documents",
    "read_corpus",
    "read_lexicon",
    "repair_texts",
    "score_models",
]

# Pickle functions by value so that executors need NumPy and PyArrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
