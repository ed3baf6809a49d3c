"""Test the corpus jobs and pipeline on sample tables, edge-case rows and empty tables."""

import hashlib

import pytest

import corpus_pipeline
from riskloom.llm import queries
from riskloom.llm.tables import SCHEMAS, read_corpus_table
from riskloom.sources.workspace import materialize
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.results import collect_by_key, collect_dicts, values


def sha256(content):
    return hashlib.sha256(content.encode()).hexdigest()


def collect_holdout_rows(spark, sample_dir, result):
    assert result.count() == read_corpus_table(spark, sample_dir, "documents").count()
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    return collect_dicts(result.filter("held_out").join(labels_df, "doc_id"))


def test_quality_grades_agree_with_held_out_labels(spark, sample_dir):
    rows = collect_holdout_rows(
        spark, sample_dir, queries.quality_grades(spark, sample_dir)
    )
    assert sum(row["selected"] == row["quality"] for row in rows) > 0.95 * len(rows)


def test_toxicity_scores_agree_with_held_out_labels(spark, sample_dir):
    rows = collect_holdout_rows(
        spark, sample_dir, queries.toxicity_scores(spark, sample_dir)
    )
    true_positives = sum(row["predicted"] and row["toxic"] for row in rows)
    assert true_positives > 0.9 * sum(row["predicted"] for row in rows)
    assert true_positives > 0.6 * sum(row["toxic"] for row in rows)


def test_token_digests_match_library(spark, small_sample_dir, library_tokenizer):
    rows = collect_by_key(queries.token_round_trip(spark, small_sample_dir), "doc_id")
    docs = collect_by_key(
        read_corpus_table(spark, small_sample_dir, "documents"), "doc_id"
    )
    assert rows.keys() == docs.keys()
    for doc_id, doc in docs.items():
        ids = library_tokenizer.encode(doc["text"]).ids
        assert rows[doc_id]["ids_sha256"] == sha256(",".join(map(str, ids)))
        assert rows[doc_id]["decoded_sha256"] == sha256(doc["text"])


def test_sequence_packing_preserves_token_count(
    spark, small_sample_dir, library_tokenizer, tmp_path
):
    sequences_df = queries.packed_sequences(
        spark, small_sample_dir, str(tmp_path / "packed")
    )
    texts = values(read_corpus_table(spark, small_sample_dir, "documents"), "text")
    expected_count = sum(
        len(encoded.ids) + 1 for encoded in library_tokenizer.encode_batch(texts)
    )
    assert sum(values(sequences_df, "n_tokens")) == expected_count and any(
        tmp_path.glob("packed/*.parquet")
    )


@pytest.mark.parametrize("job", [queries.maximal_chats, queries.mixture_rates])
def test_native_jobs_use_no_python_udfs(spark, small_sample_dir, job, capsys):
    result = job(spark, small_sample_dir)
    result.explain()
    plan = capsys.readouterr().out
    assert result.count() and "Python" not in plan and "Arrow" not in plan


def test_each_stage_consumes_previous_stage_output(
    spark, sample_dir, table, library_tokenizer
):
    sample_df = read_corpus_table(spark, sample_dir, "documents")
    labelled_rows = collect_dicts(
        sample_df.join(read_corpus_table(spark, sample_dir, "labels"), "doc_id")
    )
    clean_texts = {
        row["text"] for row in labelled_rows if row["quality"] and not row["toxic"]
    }
    longest_text = max(sorted(clean_texts), key=len)
    edge_cases = [
        5 * (None,),
        (-1, "", "en", "s", 0),
        (-2, longest_text * 40, None, None, 1),
    ]
    edge_cases += [(-3, f"{longest_text} again", "en", None, None)] * 2
    docs_df = with_conflicting_columns(
        sample_df.union(table(edge_cases, SCHEMAS["documents"]))
    )

    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, sample_dir))
        stage_outputs[name] = collect_dicts(docs_df)
        if name != "encoding":
            assert (
                docs_df.dtypes == input_df.dtypes
                and docs_df.subtract(input_df).isEmpty()
            )
            assert_conflicting_columns_preserved(stage_outputs[name])

    def get_retention_rate(stage_name, predicate):
        texts = {row["text"] for row in labelled_rows if predicate(row)}
        return len(texts & {row["text"] for row in stage_outputs[stage_name]}) / len(
            texts
        )

    assert get_retention_rate("quality", lambda row: not row["quality"]) < 0.05
    assert (
        get_retention_rate("toxicity", lambda row: row["toxic"] and row["quality"])
        < 0.3
    )
    assert get_retention_rate("toxicity", lambda row: row["text"] in clean_texts) > 0.97
    texts = [row["text"] for row in stage_outputs["near_dedup"] if row["text"]]
    assert len(texts) == len(set(texts))
    assert [text for text in texts if text.startswith(longest_text)] == [
        f"{longest_text} again"
    ]
    encoded = library_tokenizer.encode_batch(
        [row["text"] or "" for row in stage_outputs["mixing"]]
    )
    assert sorted(row["token_ids"] for row in stage_outputs["encoding"]) == sorted(
        e.ids for e in encoded
    )
    assert all(row["round_trip"] for row in stage_outputs["encoding"])


def test_pipeline_returns_no_rows_for_empty_tables(spark, table, tmp_path):
    for name in ("documents", "labels"):
        table([], SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns == ["doc_id", "n_tokens", "token_ids", "round_trip"]
        and result.isEmpty()
    )
