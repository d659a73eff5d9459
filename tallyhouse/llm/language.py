"""Language identification with a string kernel.

The blended-spectrum presence kernel counts the character n-grams shared by two texts, up to a maximum length,
and is normalized to 1 for identical texts (Ionescu, Popescu and Cahill, 2014). A one-vs-rest kernel ridge
regression is trained per language. The Nyström approximation restricts the models to a few landmark texts, so
training only needs sums of landmark-sized matrices, which are computed on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    col,
    row_number,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import Batches, map_partitions
from tallyhouse.llm.expressions import select_id_and_text
from tallyhouse.operators.slicing import array_literal
from tallyhouse.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MATRIX_ROWS = 64
TRAINING_TASKS = 12


@dataclass(frozen=True)
class NgramFeaturizer:
    """Hashes lowercased character n-grams of length 1 to `longest` into `2 ** hash_bits` features."""

    longest: int = 4
    hash_bits: int = 15

    def presence(self, texts: Sequence[str | None]) -> np.ndarray:
        """Return a binary feature matrix with one row per text and a 1 for each n-gram it contains."""
        matrix = np.zeros((len(texts), 1 << self.hash_bits), np.float32)
        for row, text in zip(matrix, texts):
            if text:
                code_points = np.frombuffer(
                    f" {text.lower()} ".encode("utf-32-le"), np.uint32
                )
                hashes = np.ones(len(code_points) + 1, np.uint32)
                for offset in range(self.longest):
                    # Fibonacci hashing: multiply by 2^32 over the golden ratio and keep the leading bits.
                    hashes = (hashes[:-1] + code_points[offset:]) * np.uint32(
                        0x9E3779B1
                    )
                    row[(hashes >> (32 - self.hash_bits)).astype(np.intp)] = 1
        return matrix

    def products(self, texts: Sequence[str | None], matrix: np.ndarray) -> np.ndarray:
        """Multiply the texts' L2-normalized presence vectors by `matrix`."""
        presence = self.presence(texts)
        return presence @ matrix / _l2_norms(presence)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier whose `weights` matrix has one row per n-gram feature and one column per language.

    The kernel is a dot product, so the landmarks are multiplied by their coefficients once, during training.
    Scoring a batch against all landmarks then takes a single matrix multiplication.
    """

    languages: list[str]
    weights: np.ndarray
    spectrum: NgramFeaturizer

    @classmethod
    @scratch_scope()
    def fit(
        cls,
        examples: DataFrame,
        *,
        training_rows: int = 20_000,
        landmarks: int = 384,
        ridge: float = 0.01,
        spectrum: NgramFeaturizer = NgramFeaturizer(),
    ) -> LanguageModel:
        """Train on the `text` and `lang` columns, ignoring rows with no label or no letters.

        Samples at most `training_rows` distinct texts, of which at most `landmarks` become landmarks. Both limits
        are split evenly across languages. Sampling is based on a hash of the text, so it is deterministic.
        """
        labelled = examples.select("text", "lang").filter(
            col("lang").isNotNull() & _has_letter()
        )
        distinct_count = approx_count_distinct(xxhash64("text"))
        counts = dict(
            labelled.groupBy("lang").agg(distinct_count).limit(landmarks + 1).collect()
        )
        if len(counts) > min(landmarks, training_rows):
            raise ValueError(
                "there must be at least one landmark and one training row per language"
            )
        if not counts:
            return cls(
                [UNDETERMINED],
                np.zeros((1 << spectrum.hash_bits, 1), np.float32),
                spectrum,
            )

        sample = materialize(
            _sample_per_language(labelled, counts, training_rows // len(counts))
        )
        basis = _landmark_vectors(
            sample.filter(col("draw") <= landmarks // len(counts)), spectrum
        )
        gram, moments = _build_normal_equations(sample, basis, len(counts), spectrum)
        vectors = _unpack_unit_vectors(basis)
        coefficients = _solve_ridge(
            gram, moments, (vectors.T @ vectors).astype(np.float64), ridge
        )
        return cls(sorted(counts), vectors @ coefficients.astype(np.float32), spectrum)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, `lang_pred` for its full text and `score` (top regression output, clipped to 0..1).

    Texts that are null or contain no letters get `und` with a score of 0, as do all texts if the model had no
    training examples. Ties go to the first language in alphabetical order.
    """

    def predict(batches: Batches) -> Iterator[list]:
        labels = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            texts = batch["text"].to_pylist()
            scores = np.concatenate(
                [
                    model.spectrum.products(texts[block], model.weights)
                    for block in _blocks(texts)
                ]
            )
            label_indices = np.where(
                [text is None for text in texts], -1, scores.argmax(axis=1)
            )
            yield [
                batch["doc_id"],
                labels[label_indices],
                scores.max(axis=1).clip(0, 1).astype(np.float64).round(4),
            ]

    texts = select_id_and_text(docs).withColumn(
        "text", when(_has_letter(), col("text"))
    )
    return map_partitions(
        texts, predict, "doc_id bigint, lang_pred string, score double"
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _blocks(texts: Sequence) -> Iterator[slice]:
    return (
        slice(start, start + MATRIX_ROWS) for start in range(0, len(texts), MATRIX_ROWS)
    )


def _l2_norms(presence: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(presence.sum(axis=1, keepdims=True), 1))


def _sample_per_language(
    labelled: DataFrame, counts: dict[str, int], max_per_language: int
) -> DataFrame:
    """Return a stratified sample with `text`, `language` (label index) and `draw` (rank, 1 to `max_per_language`).

    Each language is downsampled to about twice its quota before the shuffle. Duplicate texts are kept or dropped
    together, so `counts` must count distinct texts.
    """
    languages = sorted(counts)
    fractions = array_literal(
        [2 * max_per_language / counts[lang] for lang in languages], "double"
    )
    label_index = (
        array_position(array_literal(languages, "string"), col("lang")) - 1
    ).cast("int")
    uniform_hash = shiftrightunsigned(xxhash64("text"), 11) / 2**53
    sampled = labelled.select("text", label_index.alias("language")).filter(
        uniform_hash < fractions[col("language")]
    )
    sample_rank = row_number().over(
        Window.partitionBy("language").orderBy(uniform_hash)
    )
    return (
        sampled.distinct()
        .withColumn("draw", sample_rank)
        .filter(col("draw") <= max_per_language)
    )


def _landmark_vectors(landmarks: DataFrame, spectrum: NgramFeaturizer) -> np.ndarray:
    """Return the bit-packed presence vector of each landmark."""

    def pack_vectors(batches: Batches) -> Iterator[list]:
        for batch in batches:
            yield [
                [
                    np.packbits(spectrum.presence([text]) > 0).tobytes()
                    for text in batch["text"].to_pylist()
                ]
            ]

    packed = map_partitions(
        landmarks.select("text"), pack_vectors, "bits binary"
    ).collect()
    return np.stack([np.frombuffer(bits, np.uint8) for (bits,) in sorted(packed)])


def _unpack_unit_vectors(packed: np.ndarray) -> np.ndarray:
    presence = np.unpackbits(packed, axis=1).astype(np.float32)
    presence /= _l2_norms(presence)
    return presence.T


def _build_normal_equations(
    sample: DataFrame, basis: np.ndarray, num_languages: int, spectrum: NgramFeaturizer
) -> tuple[np.ndarray, np.ndarray]:
    """Compute K'K and K'Y, where K is the example-by-landmark kernel matrix and Y holds one-hot language labels."""

    def compute_partial_sums(batches: Batches) -> Iterator[list]:
        landmarks = _unpack_unit_vectors(basis)
        sums = np.zeros((len(basis), len(basis) + num_languages))
        for batch in batches:
            texts = batch["text"].to_pylist()
            targets = np.eye(num_languages)[batch["language"].to_numpy()]
            for block in _blocks(texts):
                kernel = spectrum.products(texts[block], landmarks).astype(np.float64)
                sums += kernel.T @ np.hstack([kernel, targets[block]])
        yield [[sums.tobytes()]]

    partial_sums = map_partitions(
        sample.repartition(TRAINING_TASKS), compute_partial_sums, "sums binary"
    ).collect()
    sums = sum(np.frombuffer(buffer) for (buffer,) in partial_sums).reshape(
        len(basis), -1
    )
    return sums[:, : len(basis)], sums[:, len(basis) :]


def _solve_ridge(
    gram: np.ndarray, moments: np.ndarray, landmark_kernel: np.ndarray, ridge: float
) -> np.ndarray:
    """Solve for landmark coefficients by ridge regression on the Nyström features, dropping near-zero eigenvalues."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    significant = eigenvalues > 1e-6 * eigenvalues.max()
    whitener = eigenvectors[:, significant] / np.sqrt(eigenvalues[significant])
    return whitener @ np.linalg.solve(
        whitener.T @ gram @ whitener + ridge * np.eye(significant.sum()),
        whitener.T @ moments,
    )
