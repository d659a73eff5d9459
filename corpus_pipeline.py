"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output, and the source table directory.
Every stage except the last preserves the document schema.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.exact_dedup import drop_exact_duplicates
from tallyhouse.llm.jaccard import drop_near_duplicates
from tallyhouse.llm.jobs import (
    PIECE_MODEL,
    read_table,
    build_default_mixture,
    tokenizer_file,
)
from tallyhouse.llm.pieces import encode_pieces
from tallyhouse.llm.quality import (
    QualityModel,
    drop_low_quality,
    filter_trusted_documents,
)
from tallyhouse.sources.scratch import IterationState


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, too short, too repetitive or unlike the trusted documents."""
    trusted_docs = filter_trusted_documents(docs, read_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, QualityModel.fit(docs, trusted_docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with at least 80% Jaccard similarity on five-word shingles, keeping the smallest id.

    Rows without an id are retained.
    """
    return drop_near_duplicates(docs, width=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times so that every source, including null, reaches its target weight."""
    return build_default_mixture(docs).apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its SentencePiece `ids`, validated by decoding. Null text produces no ids."""
    return encode_pieces(
        docs, tokenizer_file(PIECE_MODEL), carry=("doc_id", "lang", "source")
    )


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mix", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    state = IterationState()
    *preprocessing_stages, (_, final_stage) = STAGES
    for _, stage in preprocessing_stages:
        docs = state.write_only(partial(stage, spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
