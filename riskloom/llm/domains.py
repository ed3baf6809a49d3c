"""A naive Bayes domain classifier for texts, using only built-in DataFrame functions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    pmod,
    posexplode,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from riskloom.llm.columns import bind, text_or_empty
from riskloom.sources.workspace import materialize

# Together these limit the broadcast model to about 17 MB.
NUM_BUCKETS = 1 << 15
MAX_DOMAINS = 64

SMOOTHING = 0.1
# Words aren't independent, so cap a text's effective word count to avoid overconfident posteriors.
EVIDENCE_WORDS = 4


@dataclass(frozen=True)
class DomainModel:
    """Domains, their priors, and a table of log-likelihood ``scores`` per word ``bucket``."""

    domains: tuple[str | None, ...]
    priors: tuple[float, ...]
    table: DataFrame


def fit_domain_model(
    labeled_docs: DataFrame, domain_col: str, text_col: str = "text"
) -> DomainModel:
    """Fit the model on hashed word counts from all rows with a domain, including duplicates.

    Each prior is the domain's fraction of all words. With no labeled words, the only domain is
    None. Raises ``ValueError`` if there are more than ``MAX_DOMAINS`` domains.
    """
    counts = materialize(
        labeled_docs.select(
            col(domain_col).cast("string").alias("domain"), _explode_words(text_col)
        )
        .select("domain", _word_bucket())
        .dropna()
        .groupBy("domain", "bucket")
        .count()
    )
    totals = dict(
        sorted(counts.groupBy("domain").sum("count").limit(MAX_DOMAINS + 1).collect())
    )
    if len(totals) > MAX_DOMAINS:
        raise ValueError(f"{domain_col} has more than {MAX_DOMAINS} domains.")
    totals = totals or {None: 1}
    mean_total = sum(totals.values()) / len(totals)

    def log_likelihood(domain: str | None) -> Column:
        word_count = F.sum(when(col("domain") == domain, col("count")).otherwise(0))
        return log(word_count / totals[domain] + SMOOTHING / mean_total)

    table = counts.groupBy("bucket").agg(
        array(*map(log_likelihood, totals)).alias("scores")
    )
    priors = tuple(total / sum(totals.values()) for total in totals.values())
    return DomainModel(tuple(totals), priors, table)


def compute_domain_posteriors(
    docs: DataFrame, model: DomainModel, keys: Sequence[str], text_col: str = "text"
) -> DataFrame:
    """Return ``n_rows``, ``n_tokens`` per row and the domain ``posterior``, grouped by ``keys``.

    Rows with the same keys must have the same text. Tokens are whitespace-separated words, and no
    text is truncated. Texts with no known words fall back to the priors.
    """
    domain_indices = range(len(model.domains))
    sums = (
        docs.select(*keys, _explode_words(text_col))
        .select(*keys, "place", _word_bucket())
        .join(broadcast(model.table), "bucket", "left")
        .groupBy(*keys)
        .agg(
            count_if(col("place") == 0).alias("n_rows"),
            count("bucket").alias("words"),
            array(*(zeroifnull(F.sum(col("scores")[i])) for i in domain_indices)).alias(
                "sums"
            ),
        )
    )
    n_tokens = (col("words") / col("n_rows")).cast("bigint")
    weight = least(n_tokens, lit(EVIDENCE_WORDS)) / greatest("words", lit(1))
    logits = array(
        *(col("sums")[i] * weight + math.log(model.priors[i]) for i in domain_indices)
    )
    posterior = _softmax(logits).alias("posterior")
    return sums.select(*keys, "n_rows", n_tokens.alias("n_tokens"), posterior)


def _explode_words(text_col: str) -> Column:
    """Explode each text into at least one row of ``place`` and ``word``; words may be empty."""
    return posexplode(split(text_or_empty(text_col), r"\s")).alias("place", "word")


def _word_bucket() -> Column:
    return when(col("word") != "", pmod(xxhash64("word"), NUM_BUCKETS)).alias("bucket")


def _softmax(logits: Column) -> Column:
    def shifted_exp(values: Column) -> Column:
        return bind(
            array_max(values),
            lambda max_logit: transform(values, lambda x: exp(x - max_logit)),
        )

    def normalize(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
        return bind(
            total, lambda denominator: transform(values, lambda x: x / denominator)
        )

    return bind(bind(logits, shifted_exp), normalize)
