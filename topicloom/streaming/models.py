"""Topic inference and online model training over a stream of motions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicloom.operators.inference import dominant_topics
from topicloom.operators.lexicon import Lexicon
from topicloom.operators.model import PRIOR, TopicModel
from topicloom.operators.online import update_model
from topicloom.sources.models import read_model, read_model_rows, write_model
from topicloom.sources.versions import VersionedDirectory
from topicloom.streaming.state import AppendTable, StreamJob

Priors = tuple[float, float]

_TAGS_SCHEMA = "doc_id bigint, n_known int, topic int, share double"


class TopicTagger(StreamJob):
    """Infers each incoming motion's dominant topic with a fixed model and appends it to a table."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        lexicon: Lexicon,
        model: TopicModel,
        priors: Priors = (PRIOR, PRIOR),
    ) -> None:
        super().__init__(spark, target)
        self._priors = priors
        self._lexicon = lexicon
        self._model = model
        self._tags = AppendTable(spark, f"{target}/tags", _TAGS_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._tags.append(
            batch_id,
            dominant_topics(batch_df, self._lexicon, self._model, *self._priors),
        )

    def result(self) -> DataFrame:
        """Return ``(doc_id, n_known, topic, share)`` for each motion."""
        return self._tags.read()


class ModelUpdater(StreamJob):
    """Trains a model incrementally and saves it after each batch, so training can resume after a restart."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        lexicon: Lexicon,
        initial: TopicModel,
        priors: Priors = (PRIOR, PRIOR),
        retention: float = 1.0,
    ) -> None:
        super().__init__(spark, target)
        self._priors = priors
        self._lexicon = lexicon
        self._initial = initial
        self._retention = retention
        self._models = VersionedDirectory(spark, f"{target}/model")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._models.has(batch_id):
            return
        previous_version = self._models.latest()
        model = (
            self._initial
            if previous_version is None
            else read_model(self.spark, self._models.path(previous_version))
        )
        alpha, beta = self._priors
        with self._models.write(batch_id) as staging_dir:
            write_model(
                self.spark,
                update_model(
                    model,
                    batch_df,
                    self._lexicon,
                    self._retention,
                    alpha=alpha,
                    beta=beta,
                ),
                staging_dir,
            )
        self._models.discard_before(batch_id - 1)

    def result(self) -> DataFrame:
        """Return ``(topic, term_id, term, weight)`` for the latest model, or the initial one before the first batch."""
        latest_version = self._models.latest()
        if latest_version is None:
            topic_terms_df = self._initial.topic_terms(self.spark)
        else:
            topic_terms_df = read_model_rows(
                self.spark, self._models.path(latest_version)
            )
        return topic_terms_df.selectExpr(
            "topic", "term_id", "term", "double(weight) AS weight"
        )
