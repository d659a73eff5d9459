"""Jobs that run the LLM operators on a folder containing the `documents`, `labels` and `pages` tables."""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tallyhouse.errors import MissingStateError
from tallyhouse.llm.batches import map_batches
from tallyhouse.llm.capture_index import build_capture_index
from tallyhouse.llm.exact_dedup import find_exact_duplicates
from tallyhouse.llm.jaccard import find_similarity_components
from tallyhouse.llm.language import LanguageModel, identify_languages
from tallyhouse.llm.mixing import Mixture, assign_cyclic_weights, prose_ratio
from tallyhouse.llm.pieces import encode_pieces
from tallyhouse.llm.quality import QualityModel, score_quality, filter_trusted_documents
from tallyhouse.llm.ragged import RaggedArray
from tallyhouse.llm.repeated_spans import remove_repeated_spans
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.url_filter import filter_urls
from tallyhouse.llm.warc import write_warc
from tallyhouse.operators.rows import create_literal_df
from tallyhouse.sources.scratch import create_temp_target_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingStateError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def build_default_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture that cycles source weights 5, 2 and 1, allows up to three epochs and prioritizes plain prose."""
    return Mixture(assign_cyclic_weights(docs, SOURCE_WEIGHTS), quality=prose_ratio())


def orc_token_files(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write token ids to ORC files, then read them back to report each document's offset, length and checksum."""

    def compute_checksums(batch: pa.RecordBatch) -> list:
        token_ids = RaggedArray.of_lists(batch["ids"]).split()
        return [
            *batch.columns[:3],
            [zlib.crc32(ids.astype("<u4")) for ids in token_ids],
        ]

    folder = f"{target_dir or create_temp_target_dir(spark)}/tokens"
    write_token_files(
        read_table(spark, source_dir, "documents"),
        folder,
        tokenizer_file(BYTE_TOKENIZER),
        end_id=END_ID,
    )
    schema_ddl = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return map_batches(read_token_files(spark, folder), compute_checksums, schema_ddl)


def kernel_language_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are excluded from training and flagged `held_out`."""
    docs = read_table(spark, source_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(docs, LanguageModel.fit(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def jaccard_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find connected components of documents with at least 90% Jaccard similarity on three-word shingles."""
    return find_similarity_components(
        read_table(spark, source_dir, "documents"), width=3, percent=90
    )


def exact_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find exact duplicates and mark the document with the largest id in each group as kept."""
    return find_exact_duplicates(
        read_table(spark, source_dir, "documents"), keep="largest"
    )


def sentencepiece_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    return encode_pieces(
        read_table(spark, source_dir, "documents"), tokenizer_file(PIECE_MODEL)
    )


def warc_capture_index(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files and return a sorted index of their captures."""
    folder = f"{target_dir or create_temp_target_dir(spark)}/archives"
    write_warc(read_table(spark, source_dir, "pages"), folder)
    record_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return build_capture_index(spark, folder).select(
        *record_cols, "url_key", "capture_number", "position"
    )


def sentence_span_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove spans that occur earlier in the corpus from each document."""
    return remove_repeated_spans(read_table(spark, source_dir, "documents"))


def link_graph_url_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its host's trust and distrust scores."""
    rules = create_literal_df(
        spark, URL_RULES, {"host": "string", "path": "string", "verdict": "string"}
    )
    return filter_urls(read_table(spark, source_dir, "pages"), rules)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute how many words to sample from each document for a source mixture the size of the corpus."""
    docs = read_table(spark, source_dir, "documents")
    return build_default_mixture(docs).plan(docs)


def likelihood_ratio_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score document quality using count-based heuristics and similarity to documents labelled good."""
    docs = read_table(spark, source_dir, "documents")
    trusted_docs = filter_trusted_documents(
        docs, read_table(spark, source_dir, "labels")
    )
    return score_quality(docs, QualityModel.fit(docs, trusted_docs))
