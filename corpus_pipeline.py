"""From raw documents to a training mix: the stages of a corpus, one after the other.

Each stage takes the documents that the stage before it left, as they were written,
and returns a DataFrame. ``run`` writes every stage's result as Parquet under the
shared checkpoint folder, so a lost executor costs part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct.llm import decontamination, language_id, mixing, near_duplicates, secret_scan
from precinct.session import checkpoint_root, scratch_path

# Below this mean probability, no language accounts for a text.
LEAST_LANGUAGE_SCORE = 0.3


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``gone``, which is written first so that Spark knows its size."""
    checkpoint_root(docs.sparkSession)
    return docs.join(gone.select("doc_id").checkpoint(), "doc_id", "left_anti").select(*docs.columns)


def keep_known_languages(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter and texts that look like none of the labelled languages."""
    field = language_id.sample_and_fit(docs, F.lit(True))
    found = language_id.identify_languages(docs, field)
    return _without(docs, found.where((F.col("lang_pred") == "und") | (F.col("score") < LEAST_LANGUAGE_SCORE)))


def drop_near_duplicates(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    return _without(docs, near_duplicates.near_duplicates(docs).where("NOT kept"))


def drop_contaminated(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, decontamination.find_contamination(docs, benchmark).where(decontamination.is_contaminated()))


def redact_secrets(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the text; the documents stay."""
    return secret_scan.redact(docs, secret_scan.find_secrets(docs).where("chance >= 0.5"))


def mix(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that large sources weigh as the square root of their size, in random order."""
    return mixing.mix_sources(docs, mixing.tempered_weights(mixing.source_counts(docs)))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret redaction", redact_secrets),
    ("source mixing", mix),
]


def run(spark, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir`` and return the mix."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
