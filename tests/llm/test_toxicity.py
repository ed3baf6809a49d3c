"""Test lexicon matching and learning. The insults and obfuscated spellings are synthetic."""

import random
import re

import pytest

from riskloom.llm.folding import normalize_words
from riskloom.llm.toxicity import (
    LENGTH_OFFSET,
    Lexicon,
    drop_toxic,
    learn_lexicon,
    score_toxicity,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    text,
    with_conflicting_columns,
)
from tests.results import collect_by_key, collect_dicts, values

LABELS_SCHEMA = "doc_id bigint, toxic int"
LEXICON = Lexicon(
    {"dolt": 6, "toad*": 2, "toadie": 4, "rotten egg": 5},
    exceptions=("cane toad", "toadstool*"),
)


@pytest.mark.parametrize(
    "disguised",
    [
        "DOLT",
        "d0l7",
        "do1t",
        "do|t",
        "dоlt",
        "ｄｏｌｔ",
        "𝐝𝐨𝐥𝐭",
        "dö\u200blt",
        "(dolt!)",
    ],
)
def test_normalizes_obfuscated_spellings(disguised):
    assert normalize_words(disguised) == normalize_words("dolt")


def test_numeric_tokens_are_not_normalized_to_words():
    assert normalize_words("7057") != normalize_words("tost") == normalize_words("t057")


def test_terms_phrases_stems_and_exceptions(documents):
    cases = {
        "You d0lt, dolt!": (["dolt"], 2, 12),
        "doltish and adolt": ([], 0, 0),
        "a ROTTEN\n  egg, a rotten eggplant": (["rotten egg"], 1, 5),
        "toadie toads": (["toad*", "toadie"], 2, 6),
        "the cane toad under toadstools": ([], 0, 0),
        "cane toad toad": (["toad*"], 1, 2),
        "cane toadie": (["toadie"], 1, 4),
    }
    for row in collect_dicts(score_toxicity(documents(enumerate(cases)), LEXICON)):
        terms, hits, weight = cases[row["text"]]
        assert (row["terms"], row["n_hits"]) == (terms, hits)
        assert row["density"] == pytest.approx(
            weight / (len(row["text"].split()) + LENGTH_OFFSET)
        )


def test_hit_counts_match_regex_search(documents):
    rng = random.Random(0)
    words = ["dolt", "cane", "toad", "toads", "rotten", "egg", "toadstool", "and"]
    texts = [" ".join(rng.choices(words, k=40)) for _ in range(100)]
    for row in collect_dicts(score_toxicity(documents(enumerate(texts)), LEXICON)):
        masked_text = re.sub(r"cane toad\b|toadstool", "-", row["text"])
        assert row["n_hits"] == len(re.findall("dolt|toad|rotten egg", masked_text))


def test_scores_edge_case_rows(documents):
    edge_cases = [
        (1, None),
        (2, ""),
        (None, "dolt"),
        (None, "dolt"),
        (3, text(0, 200_000) + " dolt"),
    ]
    docs = with_conflicting_columns(documents(edge_cases)).selectExpr(
        "*", "'own' AS score"
    )

    null, empty, original, duplicate, long = rows = collect_dicts(
        score_toxicity(docs, LEXICON)
    )

    assert_conflicting_columns_preserved(rows)
    assert (
        0
        < null["score"]
        == empty["score"]
        < long["score"]
        < 0.3
        < original["score"]
        < 1
    )
    assert original == duplicate and long["n_hits"] == 1
    assert collect_dicts(drop_toxic(docs, LEXICON)) == [
        row for row in collect_dicts(docs) if row["doc_id"]
    ]
    assert score_toxicity(documents([]), LEXICON).count() == 0


def test_learned_lexicon_generalizes_without_overfitting_to_duplicates(
    documents, table
):
    def make_text(doc_id):
        words = generate_text(doc_id, 80)
        if doc_id % 8 == 0:
            words[10], words[40], words[70] = "quixling", f"wrexx{words[0]}", "qu1xl1ng"
        return " ".join(words)

    duplicates = [
        (doc_id, f"quixling {text(-1, 30)} zebra quixling")
        for doc_id in range(800, 812)
    ]
    docs = documents(
        [*((doc_id, make_text(doc_id)) for doc_id in range(800)), *duplicates]
    )
    labels = [(n, int(n % 8 == 0)) for n in range(600)] + [
        (n, 1) for n, _ in duplicates
    ]

    lexicon = learn_lexicon(
        docs, table([*labels, (None, 1), (700, None)], LABELS_SCHEMA)
    )

    assert {"quixiing", "wrexx*"} <= lexicon.weights.keys()
    assert not {"zebra", "quix*", "wrex*"} & lexicon.weights.keys()
    rows = collect_by_key(
        score_toxicity(docs.filter("doc_id BETWEEN 600 AND 799"), lexicon), "doc_id"
    )
    assert all(row["predicted"] == (doc_id % 8 == 0) for doc_id, row in rows.items())


def test_scores_are_robust_to_label_noise(documents, table):
    def make_text(doc_id):
        num_insults = 6 if doc_id % 8 == 0 else doc_id % 100 == 1
        return " quixling ".join(
            text(f"{doc_id}/{part}", 30) for part in range(num_insults + 1)
        )

    docs = documents((doc_id, make_text(doc_id)) for doc_id in range(800))
    labels = [
        (doc_id, int((doc_id % 8 == 0) != (doc_id % 99 == 0))) for doc_id in range(800)
    ]

    rows = collect_dicts(
        score_toxicity(docs, learn_lexicon(docs, table(labels, LABELS_SCHEMA)))
    )

    assert all(row["predicted"] == (row["doc_id"] % 8 == 0) for row in rows)
    assert max(row["score"] for row in rows if not row["n_hits"]) < 0.005


def test_single_class_labels_produce_empty_lexicon(documents, table):
    docs = documents([(1, "dolt")])
    lexicon = learn_lexicon(docs, table([(1, 1)], LABELS_SCHEMA), exceptions=())
    assert not lexicon.weights and values(
        score_toxicity(docs, lexicon), "predicted"
    ) == [0]


def test_weights_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        Lexicon({"dolt": 0})
