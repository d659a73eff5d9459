import numpy as np
import pytest

from tallyhouse.llm.jobs import kernel_language_id, read_table
from tallyhouse.llm.language import LanguageModel, NgramFeaturizer, identify_languages
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, table

LATIN_TO_GREEK = str.maketrans("aeioubdgklmnprst", "αειουβδγκλμνπρστ")
EXAMPLES = [(seed, generate_text(seed, 2), "latin") for seed in range(12)]
EXAMPLES += [
    (seed, generate_text(seed, 2).lower().translate(LATIN_TO_GREEK), "greek")
    for seed in range(12, 24)
]


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [
        (30, None, "none"),
        (31, "123", "digits"),
        (32, generate_text(32, 2), None),
        *EXAMPLES[:3],
    ]
    return LanguageModel.fit(table(spark, EXAMPLES + ignored_rows), ridge=0.1)


def test_kernel_counts_distinct_shared_ngrams_of_all_lengths():
    def ngrams(text):
        return {
            f" {text} "[i : i + n]
            for n in range(1, 5)
            for i in range(len(text) + 3 - n)
        }

    vec_a, vec_b = NgramFeaturizer(hash_bits=22).presence(["Banana banana", "bandana"])
    assert (vec_a.sum(), vec_a @ vec_b) == (
        len(ngrams("banana banana")),
        len(ngrams("banana banana") & ngrams("bandana")),
    )


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(model):
    train_texts = [text for _, text, _ in EXAMPLES]
    test_texts = [generate_text(99, 1), "αβγ δε"]
    vectors = model.spectrum.presence(train_texts + test_texts).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    kernel = vectors @ vectors[: len(train_texts)].T
    targets = np.array(
        [[lang == name for name in model.languages] for *_, lang in EXAMPLES], float
    )
    expected = kernel[len(train_texts) :] @ np.linalg.solve(
        kernel[: len(train_texts)] + 0.1 * np.eye(len(train_texts)), targets
    )
    assert model.languages == ["greek", "latin"]
    assert model.spectrum.products(test_texts, model.weights) == pytest.approx(
        expected, abs=1e-3
    )


def test_predicts_every_edge_case_row_from_full_text(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (40, "1 + 2 = 3"),
        (41, "an " * 5_000 + generate_text(41, 20).lower().translate(LATIN_TO_GREEK)),
    ]
    predictions = identify_languages(table(spark, rows), model).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id: row.score for row in predictions if row.lang_pred == "und"} == {
        0: 0,
        1: 0,
        2: 0,
        40: 0,
    }
    assert {
        row.doc_id: row.lang_pred for row in predictions if row.doc_id in (9, 41)
    } == {9: "latin", 41: "greek"}


def test_duplicates_do_not_exclude_a_language_from_training_sample(spark):
    train_df = table(spark, [EXAMPLES[0], EXAMPLES[-1]] * 500)
    model = LanguageModel.fit(train_df, training_rows=4, landmarks=4)
    predictions = (
        identify_languages(table(spark, EXAMPLES), model)
        .select("doc_id", "lang_pred")
        .collect()
    )
    assert dict(predictions) == {doc_id: lang for doc_id, _, lang in EXAMPLES}


def test_empty_training_set_predicts_undetermined(spark, model):
    untrained_model = LanguageModel.fit(table(spark, []))
    assert identify_languages(
        table(spark, [(1, "text")]), untrained_model
    ).collect() == [(1, "und", 0)]
    assert identify_languages(table(spark, []), model).collect() == []


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "lang").collect()
    )
    predictions = kernel_language_id(spark, sample_dir).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(labels) and 0.25 < len(is_correct) / len(labels) < 0.4
    )
    assert np.mean(is_correct) > 0.98
