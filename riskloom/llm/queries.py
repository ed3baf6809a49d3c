"""Jobs that run the corpus operators on a directory of tables, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    col,
    crc32,
    element_at,
    lit,
    sha2,
    when,
)

from riskloom.llm.bpe import encode_documents
from riskloom.llm.chat import format_chats
from riskloom.llm.domains import DomainModel, fit_domain_model
from riskloom.llm.embedding_dedup import find_embedding_duplicate_groups
from riskloom.llm.mixing import compute_mixing_rates
from riskloom.llm.near_dedup import find_near_duplicate_groups
from riskloom.llm.packing import pack_documents, write_packed
from riskloom.llm.quality import QualityModel, fit_quality_model, grade_documents
from riskloom.llm.tables import read_corpus_table
from riskloom.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from riskloom.operators.joins import broadcast_if_small
from riskloom.sources.workspace import generate_output_path

# Document grades derived from the quality and toxic columns of the labels table.
JUNK, READABLE, READABLE_AND_CIVIL = 0, 1, 2


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being readable and selection flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    graded_df = grade_documents(
        docs, train_quality_model(spark, data_dir), min_grade=READABLE
    )
    return graded_df.select(
        "doc_id", held_out(), "expected_grade", "tail_probability", "selected"
    )


def maximal_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training texts and loss spans for conversations that are not a prefix of another."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document sampling rates and copy counts to equalize sources and reduce language skew."""
    model = train_language_classifier(spark, data_dir)
    rates_df = compute_mixing_rates(
        read_corpus_table(spark, data_dir, "documents"), model
    )
    top_domain_index = array_position("posterior", array_max("posterior")).cast("int")
    domain = element_at(
        lit(list(model.domains)).cast("array<string>"), top_domain_index
    )
    return rates_df.select(
        "doc_id",
        "source",
        domain.alias("domain"),
        "posterior",
        "n_tokens",
        "rate",
        "copies",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and matched lexicon terms."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored_df = score_toxicity(docs, train_toxicity_lexicon(spark, data_dir))
    return scored_df.select(
        "doc_id", held_out(), "score", "predicted", "n_hits", "terms"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's duplicate group and neighbour count at cosine similarity >= 0.9."""
    return find_embedding_duplicate_groups(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, based on 75% overlap of five-word shingles."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents as packed training sequences and return a manifest of the output."""
    sequences = pack_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path
    )
    written_df = write_packed(
        sequences, output_dir or generate_output_path(spark, "packed")
    )
    matrix_cols = ("input_ids", "position_ids")
    digests = {f"{name}_sha256": sha2(name, 256) for name in matrix_cols}
    return written_df.withColumns(digests).drop(*matrix_cols)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    joined_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return encode_documents(docs, tokenizer_path, decode=True).select(
        "doc_id",
        "n_tokens",
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "reused_chars",
    )


def held_out() -> Column:
    """Flag documents in the 25% holdout split, whose labels are excluded from training."""
    return (crc32(col("doc_id").cast("string")) % 4 == 2).alias("held_out")


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the corpus quality model. Readable texts with no toxicity label count as non-toxic."""
    readable_grade = when(col("toxic") == 1, READABLE).otherwise(READABLE_AND_CIVIL)
    grade = when(col("quality") == 0, JUNK).when(col("quality") == 1, readable_grade)
    docs, labels = _read_training_tables(spark, data_dir)
    return fit_quality_model(docs, labels.withColumn("grade", grade))


def train_toxicity_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Learn a lexicon from the corpus toxicity labels."""
    return learn_lexicon(*_read_training_tables(spark, data_dir))


def train_language_classifier(spark: SparkSession, data_dir: str) -> DomainModel:
    """Train a domain classifier on the labelled documents, using language as the domain."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    labelled_df = docs.join(
        broadcast_if_small(labels.select("doc_id")), "doc_id", "left_semi"
    )
    return fit_domain_model(labelled_df, "lang")


def _read_training_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    return read_corpus_table(spark, data_dir, "documents"), labels
