"""Build the lexicon tables from the noun files of a WordNet database (Miller, 1995)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicloom.operators.lexicon import default_stop_words
from topicloom.runtime.storage import new_folder
from topicloom.sources.tables import get_table_path


def _read_entries(spark: SparkSession, path: str) -> DataFrame:
    """Split each line on spaces into ``fields``, skipping the indented licence header."""
    return (
        spark.read.text(path)
        .filter("value RLIKE '^[^ ]'")
        .selectExpr("split(rtrim(value), ' ') AS fields")
    )


def import_wordnet(spark: SparkSession, wordnet_dir: str, output_dir: str) -> None:
    """Write the ``index.noun`` lemmas, ``noun.exc`` exceptions and built-in stop words to a new directory."""
    tables = {
        "stop_words": default_stop_words(spark),
        "noun_lexicon": _read_entries(spark, f"{wordnet_dir}/index.noun")
        .selectExpr("fields[0] AS lemma")
        .distinct(),
        "noun_exceptions": _read_entries(spark, f"{wordnet_dir}/noun.exc").selectExpr(
            "fields[0] AS form", "explode(slice(fields, 2, size(fields))) AS lemma"
        ),
    }
    with new_folder(spark, output_dir) as staging_dir:
        for table_name, df in tables.items():
            df.write.parquet(get_table_path(staging_dir, table_name))
