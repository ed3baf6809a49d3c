"""Bounded sampling of labelled texts for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from riskloom.functions.draws import uniform
from riskloom.llm.columns import text_or_empty
from riskloom.operators.sizing import parallelism
from riskloom.sources.workspace import materialize


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the ``label`` and full ``text`` of up to ``max_rows`` documents, sampled by id hash.

    Null ids, null labels and labels with no matching document are skipped. If an id has multiple
    labels or texts, the maximum is used. Null text is treated as empty. Rows are sorted by id so
    that training is reproducible on any cluster.
    """
    texts = docs.select(col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    valid_labels = materialize(
        labels.select(col(id_col).alias("id"), col(label_col).alias("label"))
        .dropna()
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("id").distinct(), "id", "left_semi")
    )
    # Pre-filter so that each task does not send ``max_rows`` candidates to the global limit.
    sample_key = uniform("id", 0, "labelled sample")
    candidates = valid_labels.filter(
        sample_key * valid_labels.count() < 2 * max_rows + 100
    )
    sampled_labels = candidates.orderBy(sample_key, "id").limit(max_rows)
    return (
        texts.join(broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(F.max("text").alias("text"))
        .repartitionByRange(min(parallelism(docs.sparkSession), max_rows), "id")
        .sortWithinPartitions("id")
        .select("label", "text")
    )
