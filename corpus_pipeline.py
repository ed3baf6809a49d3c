"""Corpus preprocessing pipeline: quality and toxicity filtering, deduplication, mixing, encoding.

Each stage takes the Spark session, the previous stage's output and the table directory. Models are
trained on the labelled documents in that directory, so they are independent of upstream filtering.
Every stage except the last preserves the input columns. See each stage's operator for its handling
of null, empty and duplicate rows. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.bpe import encode_documents
from riskloom.llm.mixing import mix_documents
from riskloom.llm.near_dedup import drop_near_duplicates
from riskloom.llm.quality import filter_by_quality
from riskloom.llm.queries import (
    READABLE,
    train_language_classifier,
    train_quality_model,
    train_toxicity_lexicon,
)
from riskloom.llm.tables import read_corpus_table
from riskloom.llm.toxicity import drop_toxic
from riskloom.sources.workspace import materialize


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality model rates as more likely readable than junk."""
    return filter_by_quality(
        docs, train_quality_model(spark, sf_dir), min_grade=READABLE
    )


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by the trained lexicon."""
    return drop_toxic(docs, train_toxicity_lexicon(spark, sf_dir))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest document ID in each group."""
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to weight sources equally and reduce language imbalance."""
    return mix_documents(docs, train_language_classifier(spark, sf_dir))


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token IDs and flag whether they decode to the original text."""
    return encode_documents(docs, decode=True).selectExpr(
        "doc_id", "n_tokens", "token_ids", "decoded = coalesce(text, '') AS round_trip"
    )


STAGES = [
    ("quality", quality),
    ("toxicity", toxicity),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
