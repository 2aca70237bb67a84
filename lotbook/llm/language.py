"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword of +1 and -1 bits. For each bit, a naive Bayes classifier over hashed byte
n-grams is trained to separate the +1 languages from the -1 languages. The predicted language is the one whose
codeword minimizes the exponential loss under those classifiers, with each bit weighted by its accuracy on that
language (loss-weighted decoding; Escalera, Pujol and Radeva, 2010).
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.llm.arrays import lengths_to_offsets, segment_sums
from lotbook.llm.batches import (
    Columns,
    with_batch_columns,
    map_batches,
    slice_by_size,
    valid_utf8_text,
)
from lotbook.llm.words import to_utf8_lines
from lotbook.sources.scratch import materialize

UNDETERMINED = "und"

# These bound the model size: 2**24 counts during fitting, and 80 bit classifiers with 2**16 weights each.
MAX_LANGUAGES = 256
FEATURE_BITS = 16

_MAX_NGRAM_LENGTH = 4
_SLICE_BYTES = 2**17
_SPACE_BYTE = 0x20
# Weight of the all-language background distribution mixed into each class's n-gram distribution.
_SMOOTHING = 0.01
# Pseudocount of neutral n-grams added to every text, which shrinks the margins of very short texts.
_PRIOR_NGRAMS = 16
_LOSS_SLOPE = 3.0


@dataclass(frozen=True)
class LanguageIdModel:
    """A fitted language identification model.

    Attributes:
        languages: the sorted language labels.
        codewords: +1 or -1 for each language and bit.
        weights: one per bit and hashed n-gram, scaled so a typical text has a margin of at least 1 for its class.
        reliability: the decoding weight for each language and bit. Each language's weights sum to 1.
    """

    languages: Sequence[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray


def design_codewords(n_languages: int) -> np.ndarray:
    """Build well-separated codewords: an exhaustive code for up to five languages, else the best of 100 random codes."""
    if n_languages <= 5:
        splits = np.arange(1, 2 ** max(n_languages - 1, 0))
        return (splits >> np.arange(n_languages)[:, None] & 1) * 2 - 1
    balanced_splits = np.tile(
        np.arange(n_languages)[:, None] % 2 * 2 - 1,
        math.ceil(10 * math.log2(n_languages)),
    )
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(balanced_splits, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed byte n-grams of the lowercased, space-padded words, and the offsets of each text."""
    data, offsets = to_utf8_lines(pc.utf8_lower(texts))
    is_letter = (data >= 0x80) | (data >= ord("a")) & (data <= ord("z"))
    follows_letter = np.roll(is_letter, 1)
    keep_mask = is_letter | follows_letter
    last_byte = np.where(is_letter, data, _SPACE_BYTE)[keep_mask].astype(np.uint32)
    continues_word = follows_letter[keep_mask]
    features = np.empty((len(last_byte), _MAX_NGRAM_LENGTH), np.intp)
    ngram = last_byte
    for length in range(_MAX_NGRAM_LENGTH):
        features[:, length] = ngram * np.uint32(0x9E3779B1) >> (32 - FEATURE_BITS)
        ngram = (
            np.where(continues_word, np.roll(ngram, 1), _SPACE_BYTE) << 8 | last_byte
        )
    return (
        features.ravel(),
        lengths_to_offsets(segment_sums(keep_mask, offsets)) * _MAX_NGRAM_LENGTH,
    )


def _compute_margins(weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Compute each binary classifier's margin for each text."""
    features, offsets = _extract_features(texts)
    totals = np.array(
        [segment_sums(bit_weights.take(features), offsets) for bit_weights in weights]
    ).reshape(len(weights), len(texts))
    return np.clip(totals / (np.diff(offsets) + _PRIOR_NGRAMS), -2, 2).T


def _count_features(
    n_languages: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    counts = np.zeros(n_languages << FEATURE_BITS, np.int64)
    for batch in batches:
        for chunk in slice_by_size(batch["text"], _SLICE_BYTES):
            features, offsets = _extract_features(batch["text"][chunk])
            label_offsets = np.repeat(
                batch["label"][chunk].to_numpy() << FEATURE_BITS, np.diff(offsets)
            )
            np.add.at(counts, label_offsets + features, 1)
    cells = np.flatnonzero(counts)
    yield {"cell": cells, "count": counts[cells]}


def _fit_bit_classifier(frequencies: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Return the two classes' log-likelihood ratios, shifted and scaled so their closest languages score +1 and -1."""
    background = frequencies.mean(axis=0)
    seen = background > 0
    positive_freqs, negative_freqs = (
        frequencies[mask].mean(axis=0)[seen] + _SMOOTHING * background[seen]
        for mask in (is_positive, ~is_positive)
    )
    log_ratios = np.log(positive_freqs / negative_freqs)
    expected_scores = frequencies[:, seen] @ log_ratios
    min_positive = expected_scores[is_positive].min()
    max_negative = expected_scores[~is_positive].max()
    weights = np.zeros(len(background), np.float32)
    weights[seen] = (log_ratios - (min_positive + max_negative) / 2) / max(
        (min_positive - max_negative) / 2, 0.01
    )
    return weights


def _compute_bit_reliability(
    sample: DataFrame, labels: np.ndarray, codewords: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute each bit classifier's training accuracy on each language, normalized to sum to 1 per language."""
    predictions = with_batch_columns(
        sample,
        "signs array<boolean>",
        lambda texts: {"signs": list(_compute_margins(weights, texts) > 0)},
        limit=_SLICE_BYTES,
    )
    rate_exprs = [
        (F.count_if(F.col("signs")[bit]) + 1) / (F.count("*") + 2)
        for bit in range(len(weights))
    ]
    rates_by_label = dict(
        predictions.groupBy("label").agg(F.array(*rate_exprs)).collect()
    )
    positive_rates = np.array([rates_by_label[label] for label in labels])
    accuracy = np.where(codewords > 0, positive_rates, 1 - positive_rates)
    return accuracy / accuracy.sum(axis=1, keepdims=True)


def fit_language_id_model(
    docs: DataFrame, sample_per_language: int = 10_000
) -> LanguageIdModel:
    """Fit a model on the full ``text`` and ``lang`` of up to roughly ``sample_per_language`` rows per language.

    Rows are sampled by a hash of ``doc_id``, so the sample does not depend on partitioning. Rows with no
    language or no letters contribute no features, and duplicate rows are each counted. Empty input returns a
    model with no languages. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    labelled = docs.select("doc_id", "text", F.col("lang").cast("string")).filter(
        F.col("lang").isNotNull()
    )
    counts_by_language = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(counts_by_language) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = list(counts_by_language)
    label = F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    n_language_docs = F.get(
        F.lit(list(counts_by_language.values())).cast("array<long>"), label.cast("int")
    )
    sampled_docs = labelled.filter(
        F.pmod(F.xxhash64("doc_id"), n_language_docs) < sample_per_language
    )
    sample = materialize(sampled_docs.select(label.alias("label"), valid_utf8_text()))

    partial_counts = map_batches(
        sample, "cell int, count long", partial(_count_features, len(languages))
    )
    cell_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros((len(languages), 2**FEATURE_BITS))
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    labels = np.flatnonzero(counts.any(axis=1))
    frequencies = counts[labels] / counts[labels].sum(axis=1, keepdims=True)

    codewords = design_codewords(len(labels))
    weights = np.array(
        [_fit_bit_classifier(frequencies, bit > 0) for bit in codewords.T]
    )
    reliability = (
        _compute_bit_reliability(sample, labels, codewords, weights)
        if len(weights)
        else np.ones(codewords.shape)
    )
    return LanguageIdModel(
        [languages[label] for label in labels], codewords, weights, reliability
    )


def compute_language_scores(code: LanguageIdModel, margins: np.ndarray) -> np.ndarray:
    """Score languages by loss-weighted decoding: return inverse losses, normalized to sum to 1 per text."""
    if len(code.languages) == 1:
        return np.ones((len(margins), 1))
    losses = [
        (np.exp(-_LOSS_SLOPE * margins * codeword) * reliability).sum(axis=1)
        for codeword, reliability in zip(code.codewords, code.reliability, strict=True)
    ]
    inverse_losses = 1 / np.column_stack(losses)
    return inverse_losses / inverse_losses.sum(axis=1, keepdims=True)


def _predict_languages(
    code: LanguageIdModel, min_lead: float, texts: pa.Array
) -> Columns:
    labels = np.full(len(texts), UNDETERMINED, object)
    top_score = np.zeros(len(texts))
    runner_up_score = np.zeros(len(texts))
    if code.languages:
        has_letters = (
            pc.match_substring_regex(texts, r"\p{L}")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        scores = compute_language_scores(code, _compute_margins(code.weights, texts))[
            has_letters
        ]
        labels[has_letters] = np.array(code.languages, object)[scores.argmax(axis=1)]
        top_score[has_letters] = scores.max(axis=1)
        runner_up_score[has_letters] = np.sort(scores, axis=1)[:, :-1].max(
            axis=1, initial=0
        )
    return {
        "lang_pred": labels,
        "score": top_score,
        "ambiguous": top_score <= min_lead * runner_up_score,
    }


def identify_languages(
    docs: DataFrame, code: LanguageIdModel, min_lead: float = 1.25
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``, computed independently from each row's full text.

    A prediction is ambiguous unless the runner-up codeword has more than ``min_lead`` times the loss of the
    best one; ties go to the first language by name. If the text is null or has no letters, or the model has no
    languages, the result is ``und`` with score 0 and is marked ambiguous. All rows are preserved, including
    duplicates, and existing columns with these names are overwritten.
    """
    schema = "lang_pred string, score double, ambiguous boolean"
    return with_batch_columns(
        docs, schema, partial(_predict_languages, code, min_lead), limit=_SLICE_BYTES
    )


def drop_ambiguous_languages(
    docs: DataFrame, code: LanguageIdModel, min_lead: float = 1.25
) -> DataFrame:
    """Return rows with an unambiguous language, unchanged. A model with no languages drops only texts without letters."""
    if not code.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions = identify_languages(
        docs.select("text", F.struct("*").alias("row")), code, min_lead
    )
    return predictions.filter(~F.col("ambiguous")).select("row.*")
