"""Toxicity scoring with a weighted lexicon.

Texts and terms are normalized the same way, and one Aho-Corasick automaton matches all terms and
exception phrases in a single pass over the full text. The weights of terms not covered by an
exception are summed and divided by the text length. The lexicon can be written by hand or learned
from labelled documents. Scoring is a single scan with no shuffle.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_prepend,
    arrays_zip,
    col,
    concat,
    count_distinct,
    desc,
    exp,
    explode,
    inline,
    left,
    lit,
    log,
    size,
    split,
    sqrt,
    struct,
    when,
    xxhash64,
)

from riskloom.llm.batches import with_text_columns
from riskloom.llm.fitting import minimize, sigmoid
from riskloom.llm.folding import normalize_words
from riskloom.llm.labelled import sample_labelled_texts
from riskloom.sources.workspace import materialize

THRESHOLD = 0.3

# Added to each word count so a single match cannot give a very short text an extreme score.
LENGTH_OFFSET = 100
STEM_LENGTHS = range(4, 9)
# Assumed label error rate, so a few mislabelled documents do not flatten the calibration curve.
LABEL_NOISE = 0.01

# Common English phrases in which a potentially offensive word is harmless.
ALLOWLIST_PHRASES = (
    "clown fish",
    "dumb waiter",
    "garbage collect*",
    "guinea pig*",
    "idiot proof",
    "jerk chicken",
    "kill switch",
    "knee jerk",
    "soap scum",
    "trash bag*",
    "trash can",
    "ugly duckling",
)


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, exception phrases, and a calibration curve that maps density to a score.

    Terms and exceptions match whole words or phrases; a trailing ``*`` matches any suffix. The
    score is ``sigmoid(intercept + slope * sqrt(density))``. With the default curve, a weight of 5
    in a 100-word text reaches ``THRESHOLD``.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ALLOWLIST_PHRASES
    intercept: float = -5.0
    slope: float = 27.0

    def __post_init__(self):
        if not all(weight > 0 for weight in self.weights.values()):
            raise ValueError("The weights of a lexicon must be positive.")


def score_toxicity(
    docs: DataFrame,
    lexicon: Lexicon,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add matched ``terms``, ``n_hits``, ``density``, ``score`` (0 to 1) and ``predicted``.

    ``predicted`` is 1 when ``score >= threshold``. If several terms start at the same word, only
    the highest-weighted one counts. Null and empty texts get the minimum score. Returns one row
    per input row, including duplicates.
    """

    def match_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        matcher = _LexiconMatcher(lexicon)
        for texts in batches:
            yield list(zip(*map(matcher.measure, texts.to_pylist())))

    matched_df = with_text_columns(
        docs,
        text_col,
        "terms array<string>, n_hits bigint, density double",
        match_batches,
    )
    score = 1 / (1 + exp(-lexicon.intercept - lexicon.slope * sqrt("density")))
    return matched_df.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def drop_toxic(
    docs: DataFrame,
    lexicon: Lexicon,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, keeping only the input columns."""
    nested_df = docs.select(struct("*").alias("row"))
    scored_df = score_toxicity(nested_df, lexicon, threshold, f"row.{text_col}")
    return scored_df.filter("predicted = 0").select("row.*")


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    exceptions: Sequence[str] = ALLOWLIST_PHRASES,
    max_rows: int = 20_000,
    max_terms: int = 20_000,
    min_support: int = 2,
    min_ratio: float = 6.0,
    min_evidence: float = 12.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Lexicon:
    """Learn words and stems, their weights and the calibration curve from 0/1 labels.

    Uses at most ``max_rows`` labelled documents, selected by ``sample_labelled_texts``. A term must
    appear in at least ``min_support`` toxic documents, and its relative frequency must be more than
    ``min_ratio`` times that in clean documents. Its log-likelihood ratio must also exceed
    ``min_evidence`` (Dunning, 1993); about one word in a million reaches the default by chance.
    Terms are weighted by their log frequency ratio, and the top ``max_terms`` are kept. Returns an
    empty lexicon if either class has no words.
    """

    def normalize_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        for texts in batches:
            yield [[" ".join(normalize_words(text)) for text in texts.to_pylist()]]

    labelled_df = sample_labelled_texts(
        docs, labels, label_col, max_rows, id_col, text_col
    )
    sample = materialize(
        with_text_columns(labelled_df, "text", "text string", normalize_batches).select(
            col("label").cast("boolean").alias("toxic"),
            xxhash64("text").alias("doc"),
            "text",
        )
    )
    num_distinct_words = size(array_except(split("text", " "), lit([""])))
    word_totals = dict(sample.groupBy("toxic").agg(F.sum(num_distinct_words)).collect())
    toxic_total = word_totals.get(True)
    clean_total = word_totals.get(False)
    if not toxic_total or not clean_total:
        return Lexicon({}, exceptions)
    ratio = (col("in_toxic") / toxic_total) / ((col("in_clean") + 1) / clean_total)
    top_terms = (
        _term_counts(sample, min_support)
        .filter(
            (ratio > max(min_ratio, 1))
            & (
                _log_likelihood_ratio(toxic_total / (toxic_total + clean_total))
                > min_evidence
            )
        )
        .select("term", log(ratio).alias("weight"))
        .orderBy(desc("weight"), "term")
        .limit(max_terms)
    )
    lexicon = Lexicon(dict(top_terms.collect()), exceptions)
    return _calibrate_lexicon(lexicon, sample) if lexicon.weights else lexicon


class _LexiconMatcher:
    """Matcher for lexicon terms. Exceptions are zero-weight entries in the same automaton."""

    def __init__(self, lexicon: Lexicon):
        self._automaton = ahocorasick.Automaton()
        sorted_terms = sorted(lexicon.weights.items(), key=lambda entry: entry[::-1])
        for term, weight in [
            *sorted_terms,
            *((phrase, 0) for phrase in lexicon.exceptions),
        ]:
            if normalized := " ".join(normalize_words(term)):
                pattern = f" {normalized}" if term.endswith("*") else f" {normalized} "
                self._automaton.add_word(pattern, (len(pattern), weight, term))
        self._automaton.make_automaton()

    def measure(self, text: str) -> tuple[list[str], int, float]:
        """Return the distinct matched terms, hit count and density (weight per word)."""
        words = normalize_words(text)
        padded_text = f" {' '.join(words)} "
        matches = self._automaton.iter(padded_text) if len(self._automaton) else ()
        # Extend each match to the end of its last word. Exceptions sort first at the same start.
        sorted_matches = sorted(
            (last_index - length, weight, padded_text.index(" ", last_index), term)
            for last_index, (length, weight, term) in matches
        )
        hits, exception_end = {}, 0
        for start, weight, end, term in sorted_matches:
            if not weight:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                hits[start] = (weight, term)
        density = sum(weight for weight, _ in hits.values()) / (
            len(words) + LENGTH_OFFSET
        )
        return sorted({term for _, term in hits.values()}), len(hits), density


def _explode_terms(word: Column) -> Column:
    """Explode a word into one row for the word itself and one per stem."""
    stems = (
        when(F.length(word) >= length, concat(left(word, lit(length)), lit("*")))
        for length in STEM_LENGTHS
    )
    return explode(array(word, *stems)).alias("term")


def _log_likelihood_ratio(toxic_frac: float) -> Column:
    """Return the log-likelihood ratio of a term's class counts against the overall word split."""
    total = col("in_toxic") + col("in_clean")

    def class_llr(count: Column, expected_frac: float) -> Column:
        return when(count > 0, count * log(count / (total * expected_frac))).otherwise(
            0.0
        )

    return class_llr(col("in_toxic"), toxic_frac) + class_llr(
        col("in_clean"), 1 - toxic_frac
    )


def _term_counts(sample: DataFrame, min_support: int) -> DataFrame:
    """Count term occurrences in toxic and clean documents, counting each word once per document.

    Toxic occurrences are deduplicated by context (previous and next word). Otherwise, duplicates
    of one toxic text would make all its rare words look toxic. A stem's toxic count excludes its
    most frequent next letter, since the longer stem or word can enter the lexicon on its own.
    """
    tokenized_df = sample.select("toxic", "doc", split("text", " ").alias("words"))
    prev_words = array_prepend("words", "").alias("before")
    next_words = F.slice("words", 2, size("words")).alias("after")
    toxic_occurrences = (
        tokenized_df.filter("toxic")
        .select(
            "doc",
            inline(arrays_zip(prev_words, col("words").alias("word"), next_words)),
        )
        .filter(col("word") != "")
        .groupBy("word", "doc")
        .agg(F.min(F.hash("before", "after")).alias("context"))
        .groupBy("word", "context")
        .agg(F.min("doc").alias("doc"))
    )
    next_letter_window = Window.partitionBy("term", left("word", F.length("term")))
    discount = when(col("term").endswith("*"), F.max("continued")).otherwise(0)
    toxic_counts = (
        toxic_occurrences.select("doc", "word", _explode_terms(col("word")))
        .dropna()
        .withColumn("continued", F.count("*").over(next_letter_window))
        .groupBy("term")
        .agg(
            (F.count("*") - discount).alias("in_toxic"),
            count_distinct("doc").alias("docs"),
        )
        .filter(col("docs") >= min_support)
    )
    clean_counts = (
        tokenized_df.filter("NOT toxic")
        .select(explode(array_distinct("words")).alias("word"))
        .groupBy("word")
        .count()
        .select("count", _explode_terms(col("word")))
        .groupBy("term")
        .agg(F.sum("count").alias("in_clean"))
    )
    return toxic_counts.join(clean_counts, "term", "left").fillna(0)


def _calibrate_lexicon(lexicon: Lexicon, sample: DataFrame) -> Lexicon:
    """Calibrate scores on the sample with Platt scaling. Soft labels keep the parameters finite."""
    scored_rows = score_toxicity(sample, lexicon).select("toxic", "density").collect()
    toxic, density = np.array(sorted(map(tuple, scored_rows)), float).T
    targets = np.where(toxic, 1 - 1 / (toxic.sum() + 2), 1 / ((1 - toxic).sum() + 2))
    features = np.column_stack([np.ones(len(density)), np.sqrt(density)])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = sigmoid(features @ params)
        probs = LABEL_NOISE + (1 - 2 * LABEL_NOISE) * scores
        loss = -(targets * np.log(probs) + (1 - targets) * np.log1p(-probs)).sum()
        derivative = (1 - 2 * LABEL_NOISE) * scores * (1 - scores)
        return loss, ((probs - targets) / (probs * (1 - probs)) * derivative) @ features

    intercept, slope = minimize(
        loss_and_gradient, np.array([lexicon.intercept, lexicon.slope])
    )
    return replace(lexicon, intercept=float(intercept), slope=float(slope))
