import random
from collections import Counter

import corpus_pipeline
from tallyhouse.llm.jobs import PIECE_MODEL, tokenizer_file
from tallyhouse.llm.pieces import decode_pieces
from tallyhouse.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, generate_words, table


def generate_text(seed: int) -> str:
    """Generate text from a fixed vocabulary, so documents look like one language but share no passages."""
    return " ".join(random.Random(seed).choices(generate_words(0, 40), k=120))


# Two sources with 20 valid documents each, plus synthetic low-quality documents and duplicates.
VALID_DOCS = [
    (doc_id, generate_text(doc_id), "xx", "ab"[doc_id % 2])
    for doc_id in range(100, 140)
]
LOW_QUALITY_DOCS = [
    (200, generate_text(200).replace(" ", " *** ")),
    (201, "again " * 50),
    (202, "too short"),
    (203, None),
]
EXACT_DUPLICATES = [VALID_DOCS[0], (300, VALID_DOCS[1][1].capitalize())]
NEAR_DUPLICATES = [
    (400, VALID_DOCS[2][1] + " One more."),
    (401, "Before it. " + VALID_DOCS[2][1]),
]


def write_tables(spark, data_dir, rows) -> str:
    table(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    labels = spark.range(100, 130).selectExpr(
        "id AS doc_id", "1 AS quality", "0 AS toxic"
    )
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_receives_previous_stage_output(spark, tmp_path, monkeypatch):
    data_dir = write_tables(
        spark,
        tmp_path,
        VALID_DOCS + LOW_QUALITY_DOCS + EXACT_DUPLICATES + NEAR_DUPLICATES,
    )
    received_ids = {}

    def spy_on_stage(name, stage):
        def run(spark, docs, sf_dir):
            assert docs.columns == table(spark, []).columns
            received_ids[name] = Counter(row.doc_id for row in docs.collect())
            return stage(spark, docs, sf_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    decoded = decode_pieces(
        corpus_pipeline.run(spark, data_dir), tokenizer_file(PIECE_MODEL)
    ).collect()

    expected_inputs = {
        "exact_dedup": VALID_DOCS + EXACT_DUPLICATES + NEAR_DUPLICATES,
        "near_dedup": VALID_DOCS + NEAR_DUPLICATES,
        "mix": VALID_DOCS,
    }
    for name, rows in expected_inputs.items():
        assert received_ids[name] == Counter(row[0] for row in rows), name
    assert Counter(doc_id for doc_id, _ in decoded) == received_ids["tokenize"]
    assert Counter("ab"[doc_id % 2] for doc_id, _ in decoded) == {
        "a": round(40 * 5 / 7),
        "b": round(40 * 2 / 7),
    }
    assert all(text == generate_text(doc_id) for doc_id, text in decoded)


def test_every_stage_handles_edge_case_rows(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, [])
    docs = materialize(table(spark, EDGE_CASE_ROWS))
    counts = {
        name: stage(spark, docs, data_dir).count()
        for name, stage in corpus_pipeline.STAGES
    }
    input_count = len(EDGE_CASE_ROWS)
    # Only the long text meets the ten-word minimum. Exact dedup treats null as empty, and one row is duplicated.
    assert counts == dict.fromkeys(counts, input_count) | {
        "quality": 1,
        "exact_dedup": input_count - 2,
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
