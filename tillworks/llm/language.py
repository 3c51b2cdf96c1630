"""Language identification with unigram models marginalized over all segmentations.

Each language has its own piece probabilities over a shared, fixed vocabulary. The likelihood of a
text is the sum over all its segmentations, computed exactly by the forward algorithm, so no single
segmentation is imposed on every language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    col,
    get,
    inline,
    lit,
    struct,
)

from tillworks.llm.corpus import in_sample
from tillworks.llm.lattice import Lattice, split_units
from tillworks.llm.pieces import Vocabulary
from tillworks.llm.tasks import Batches, map_slices, slice_bounds
from tillworks.scratch import materialize_as_parquet
from tillworks.workers import enable_pickle_by_value

UNDETERMINED = "und"

# Map ASCII digits, punctuation and symbols to spaces, since they carry little language signal.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
# Weight of the uniform distribution mixed into each model, so unseen pieces favour no language.
_SMOOTHING_WEIGHT = 0.01
# Maximum lattice size, measured as units times languages.
_LATTICE_CELLS = 40_000


@dataclass(frozen=True)
class LanguageModel:
    """Unigram log probabilities, with one row per piece and one column per entry in `languages`."""

    vocabulary: Vocabulary
    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def fit_language_model(
    labelled_docs: DataFrame,
    vocabulary: Vocabulary,
    sample_per_language: int = 2000,
    iterations: int = 3,
) -> LanguageModel:
    """Estimate piece probabilities from `text` and `lang` by expectation-maximisation.

    Trains on about `sample_per_language` full documents per language, sampled by `doc_id`. Rows
    with a null text or language are ignored. If no rows remain, the model has no languages.
    """
    labelled_docs = labelled_docs.select("doc_id", "text", "lang").dropna(
        subset=["text", "lang"]
    )
    doc_counts = dict(sorted(labelled_docs.groupBy("lang").count().collect()))
    languages = tuple(doc_counts)
    log_probabilities = np.full(
        (len(vocabulary), len(languages)), -np.log(len(vocabulary))
    )
    if languages:
        language_index = (array_position(lit(list(languages)), col("lang")) - 1).cast(
            "int"
        )
        population = get(lit(list(doc_counts.values())), language_index)
        sample = labelled_docs.filter(
            in_sample("doc_id", sample_per_language, population)
        )
        unit_counts = _unit_counts(
            sample.select(language_index.alias("language"), "text"), vocabulary
        )
        for _ in range(iterations):
            counts = _expected_piece_counts(unit_counts, vocabulary, log_probabilities)
            probabilities = counts / np.maximum(counts.sum(axis=0), 1)
            log_probabilities = np.log(
                (1 - _SMOOTHING_WEIGHT) * probabilities
                + _SMOOTHING_WEIGHT / len(vocabulary)
            )
    return LanguageModel(vocabulary, languages, log_probabilities)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `lang_pred` and `score` using only the full `text`, without a shuffle.

    `lang_pred` is the most likely language, with ties broken alphabetically. `score` is its
    posterior probability after dividing the log likelihoods by the square root of the word count,
    so that mixed-language texts and unknown scripts score low. The result is `und` with score 0 if
    the text is null or has no letters, or if the model has no languages.
    """
    enable_pickle_by_value()
    result_type = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    @arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        predictions = []
        for start, end in slice_bounds([texts]):
            predictions += _predict_languages(texts[start:end].to_pylist(), model)
        return pa.array(predictions, result_type)

    # Inline a single-element array so that downstream filters do not re-evaluate the UDF.
    return docs.drop(*result_type.names).select("*", inline(array(identify("text"))))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.6
) -> DataFrame:
    """Keep documents whose detected language scores at least `min_score`, and set `lang` to it."""
    predictions = identify_languages(
        docs.select("text", struct("*").alias("document")), model
    )
    is_confident = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    relabelled = col("document").withField("lang", col("lang_pred")).alias("document")
    return predictions.filter(is_confident).select(relabelled).select("document.*")


def log_likelihoods(
    texts: list[str | None], model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's log likelihood per language, and its number of units."""
    units = split_units([_normalize_text(text) for text in texts], model.vocabulary)
    unit_log_likelihoods = np.empty((len(model.languages), len(units.distinct)))
    block_size = max(_LATTICE_CELLS // len(model.languages), 1)
    for start in range(0, len(units.distinct), block_size):
        lattice = Lattice(units.distinct[start : start + block_size], model.vocabulary)
        log_alpha = lattice.forward(model.log_probabilities)
        unit_log_likelihoods[:, start : start + block_size] = log_alpha[lattice.exits].T
    lengths = np.diff(units.bounds)
    text_indices = np.repeat(np.arange(len(texts)), lengths)
    totals = [
        np.bincount(text_indices, language_row[units.kinds], len(texts))
        for language_row in unit_log_likelihoods
    ]
    return np.stack(totals, axis=1), lengths


def _predict_languages(
    texts: list[str | None], model: LanguageModel
) -> list[tuple[str, float]]:
    if not model.languages:
        return [(UNDETERMINED, 0.0)] * len(texts)
    totals, lengths = log_likelihoods(texts, model)
    logits = (totals - totals.max(axis=1, keepdims=True)) / np.sqrt(
        np.maximum(lengths, 1)
    )[:, None]
    scores = 1 / np.exp(logits).sum(axis=1)
    return [
        (
            (model.languages[best], score)
            if any(map(str.isalpha, text or ""))
            else (UNDETERMINED, 0.0)
        )
        for text, best, score in zip(texts, totals.argmax(axis=1), scores.tolist())
    ]


def _normalize_text(text: str | None) -> bytes:
    """Return the text's lowercased words as UTF-8, each prefixed with a single space."""
    return b" ".join(
        [b"", *(text or "").lower().encode().translate(_LETTERS_ONLY).split()]
    )


def _split_by_language(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    languages = batch["language"].to_numpy()
    for language in np.unique(languages):
        yield language, batch.filter(languages == language)


def _unit_counts(sample: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count occurrences of each distinct unit per language. Training needs only these counts."""

    def count_units(batches: Batches) -> Iterator[list]:
        for batch in batches:
            for language, rows in _split_by_language(batch):
                units = split_units(
                    list(map(_normalize_text, rows["text"].to_pylist())), vocabulary
                )
                counts = np.bincount(units.kinds)
                yield [np.full(len(counts), language), units.distinct, counts]

    partial_counts = map_slices(
        sample, count_units, "language int, unit binary, n long"
    )
    return materialize_as_parquet(
        partial_counts.groupBy("language", "unit").agg(F.sum("n").alias("n"))
    )


def _expected_piece_counts(
    unit_counts: DataFrame, vocabulary: Vocabulary, log_probabilities: np.ndarray
) -> np.ndarray:
    """Run one E-step, collecting at most one value per piece and language to the driver."""

    def accumulate_counts(batches: Batches) -> Iterator[list]:
        counts = np.zeros_like(log_probabilities)
        for batch in batches:
            for language, rows in _split_by_language(batch):
                counts[:, language] += Lattice(
                    rows["unit"], vocabulary
                ).expected_counts(
                    log_probabilities[:, language].copy(), rows["n"].to_numpy()
                )
        nonzero_indices = np.nonzero(counts)
        yield [*nonzero_indices, counts[nonzero_indices]]

    partial_counts = map_slices(
        unit_counts, accumulate_counts, "piece long, language long, n double"
    )
    totals = (
        partial_counts.groupBy("piece", "language").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros_like(log_probabilities)
    counts[totals["piece"].to_numpy(), totals["language"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    return counts
