"""Toxicity scoring with multiple-instance learning: a document is toxic if any of its sentences is.

A bag-of-words logistic model gives each sentence a probability ``p`` of being toxic. The document's probability
is their noisy-OR, ``1 - (1 - leak) * prod(1 - p)``. Only documents have labels, so training must attribute each toxic
label to some sentence, and thereby learns to locate toxic sentences. ``leak`` absorbs labels that no sentence explains.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    avg,
    broadcast,
    col,
    count,
    exp,
    explode,
    inline,
    log,
    monotonically_increasing_id,
    octet_length,
    when,
    xxhash64,
)

from callcast.llm.arrays import (
    cut,
    flatten_bytes,
    to_list_array,
    map_slices,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from callcast.llm.tables import hash_sample, materialize, select_text_columns
from callcast.llm.words import is_space, plain_words

_SCORES_SCHEMA = "doc_id bigint, score double, n_sentences int, offending array<struct<place int, text string, score double>>"
_STEPS, _STEP_SIZE = 800, 0.1
# Prior: one in this many sentences with no vocabulary words is toxic. Otherwise length alone would flag long texts.
_NON_TOXIC_PRIOR_SENTENCES = 1e6
# Toxic words co-occur, so a few could explain all labels. An L2 penalty toward this prior weight keeps the
# other weights high unless the data contradicts them.
_USUAL_WEIGHT, _PULL = 16.0, 0.001
# An L1 penalty shrinks marginally significant words, which must explain more than one label to keep their weight.
_PUSH = 0.4


@dataclass(frozen=True)
class ToxicityModel:
    """Weights for the hashes in ``words``, plus the sentence-level ``bias`` and the ``leak``, both as log odds."""

    words: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_bytes: int = 2**26,
    max_words: int = 4096,
) -> ToxicityModel:
    """Train on the ``docs`` that have a 0 or 1 label in ``labels`` (``doc_id``, ``toxic``).

    Training samples at most ``max_documents`` whole texts, totalling at most ``max_bytes``. Spark selects up to
    ``max_words`` words that are significantly associated with toxic documents, and only their occurrences are
    collected to the driver. Null ids and labels are ignored, a document with several labels takes the highest,
    and identical texts are deduplicated. With no labels, every text gets the same low score.
    """
    sample = _sample_labelled_docs(docs, labels, max_documents, max_bytes)
    bags = materialize(
        map_slices(
            sample,
            _build_bags_of_words,
            "toxic int, n_sentences int, words array<bigint>, sentences array<int>",
        )
    )
    vocabulary = materialize(_select_predictive_words(bags, max_words))
    indexed_bags = materialize(bags.withColumn("bag", monotonically_increasing_id()))
    occurrences = indexed_bags.select(
        "bag", inline(arrays_zip("words", "sentences"))
    ).toDF("bag", "word", "sentence")
    matches = occurrences.join(broadcast(vocabulary), "word").toArrow()
    bag_labels = (
        indexed_bags.select("bag", "toxic", "n_sentences").toArrow().sort_by("bag")
    )

    words, first_indices, feature_ids, _ = np.unique_all(
        matches["word"].to_numpy().view(np.uint64)
    )
    sentence_offsets = lengths_to_offsets(bag_labels["n_sentences"].to_numpy())
    sentence_ids = (
        sentence_offsets[np.searchsorted(bag_labels["bag"], matches["bag"])]
        + matches["sentence"].to_numpy()
    )
    p_value_bounds = matches["doubt"].to_numpy()[first_indices]
    *weights, bias, leak = _fit_noisy_or(
        bag_labels["toxic"].to_numpy(),
        sentence_offsets,
        sentence_ids,
        feature_ids,
        p_value_bounds,
    )
    return ToxicityModel(words, np.array(weights), bias, leak)


def score(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, ``n_sentences`` and the ``offending`` sentences for each row.

    Sentences scoring at least ``sentence_threshold`` are reported with their zero-based position and text.
    An empty or null text has no sentences, so its score is the leak probability. Null and duplicate ids pass through.
    """

    def score_batch(rows: pa.RecordBatch) -> dict:
        sentences, offsets = _split_sentences(rows["text"])
        words, word_offsets = plain_words(sentences)
        feature_ids = (
            pc.index_in(words, pa.array(model.words, pa.uint64()))
            .fill_null(len(model.words))
            .to_numpy()
        )
        weights = np.append(model.weights, 0.0)[feature_ids]
        logits = model.bias + np.bincount(
            offsets_to_segment_ids(word_offsets), weights, len(sentences)
        )
        hazard = _softplus(model.leak) + np.bincount(
            offsets_to_segment_ids(offsets), _softplus(logits), len(rows)
        )
        probabilities = _sigmoid(logits)
        flagged_ids = np.flatnonzero(probabilities >= sentence_threshold)
        positions = (
            flagged_ids - offsets[offsets_to_segment_ids(offsets)[flagged_ids]]
        ).astype(np.int32)
        fields = [
            positions,
            pc.utf8_trim_whitespace(sentences.take(flagged_ids)),
            probabilities[flagged_ids],
        ]
        offending = pa.StructArray.from_arrays(fields, ["place", "text", "score"])
        return {
            "doc_id": rows["doc_id"],
            "score": -np.expm1(-hazard),
            "n_sentences": np.diff(offsets).astype(np.int32),
            "offending": to_list_array(
                offending, np.searchsorted(flagged_ids, offsets)
            ),
        }

    return map_slices(select_text_columns(docs), score_batch, _SCORES_SCHEMA)


def _split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all sentences and each text's offsets into them, splitting at newlines and at whitespace after . ! or ?"""
    data, offsets = flatten_bytes(texts)
    is_end = data == ord("\n")
    prev_bytes = data[:-1]
    is_end[1:] |= is_space(data[1:]) & (
        (prev_bytes == ord(".")) | (prev_bytes == ord("!")) | (prev_bytes == ord("?"))
    )
    boundaries = np.union1d(np.flatnonzero(is_end) + 1, offsets)
    return cut(data, boundaries, pa.string()), np.searchsorted(boundaries, offsets)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    valid_labels = hash_sample(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")),
        max_documents,
        "doc_id",
    )
    labelled_docs = (
        select_text_columns(docs)
        .join(broadcast(valid_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    labelled_docs = materialize(
        labelled_docs.withColumns(
            {"draw": xxhash64("text"), "size": octet_length("text")}
        )
    )
    cumulative_bytes = labelled_docs.select(
        "draw", F.sum("size").over(Window.orderBy("draw")).alias("spent")
    )
    return labelled_docs.join(
        broadcast(cumulative_bytes.filter(col("spent") <= max_bytes)),
        "draw",
        "left_semi",
    )


def _build_bags_of_words(rows: pa.RecordBatch) -> dict:
    """Return each document's word hashes and the index of the sentence containing each word."""
    sentences, offsets = _split_sentences(rows["text"])
    words, word_offsets = plain_words(sentences)
    positions = np.arange(len(sentences)) - offsets[offsets_to_segment_ids(offsets)]
    return {
        "toxic": rows["toxic"],
        "n_sentences": np.diff(offsets).astype(np.int32),
        "words": to_list_array(words.view(np.int64), word_offsets[offsets]),
        "sentences": to_list_array(
            positions[offsets_to_segment_ids(word_offsets)].astype(np.int32),
            word_offsets[offsets],
        ),
    }


def _select_predictive_words(bags: DataFrame, max_words: int) -> DataFrame:
    """Select words overrepresented in toxic documents, with a likelihood ratio above the number of candidate words.

    ``doubt`` is the candidate count divided by that ratio: an upper bound on the Bonferroni-adjusted p-value,
    i.e. on the number of words expected to look this toxic by chance.
    """
    base_rate = bags.agg((F.sum("toxic") + 1) / (count("*") + 2)).first()[0] or 0.5
    doc_words = bags.select("toxic", explode(array_distinct("words")).alias("word"))
    candidates = materialize(
        doc_words.groupBy("word")
        .agg(count("*").alias("n"), avg("toxic").alias("rate"))
        .filter("n >= 3")
    )
    rate = col("rate")
    kl_divergence = rate * log(rate / base_rate) + when(
        rate < 1, (1 - rate) * log((1 - rate) / (1 - base_rate))
    ).otherwise(0)
    log_p_bound = float(np.log1p(candidates.count())) - col("n") * kl_divergence
    selected = (
        candidates.filter((rate > base_rate) & (log_p_bound < 0))
        .orderBy(log_p_bound, "word")
        .limit(max_words)
    )
    return selected.select("word", exp(log_p_bound).alias("doubt"))


def _fit_noisy_or(
    labels: np.ndarray,
    sentence_offsets: np.ndarray,
    sentence_ids: np.ndarray,
    feature_ids: np.ndarray,
    p_value_bounds: np.ndarray,
) -> np.ndarray:
    """Fit non-negative word weights, the bias and the leak by maximising the penalised likelihood with Adam.

    Word ``feature_ids[i]`` occurs in sentence ``sentence_ids[i]``. Sentences with no vocabulary words all have
    the same score, so only their count is needed.
    """
    matched_ids, sentence_ids = np.unique(sentence_ids, return_inverse=True)
    bag_ids = np.searchsorted(sentence_offsets, matched_ids, side="right") - 1
    unmatched_counts = np.diff(sentence_offsets) - np.bincount(
        bag_ids, minlength=len(labels)
    )
    params = np.array(
        [
            *np.full(len(p_value_bounds), _USUAL_WEIGHT / 4),
            -np.log(_NON_TOXIC_PRIOR_SENTENCES),
            -4.0,
        ]
    )
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _STEPS + 1):
        weights = params[:-2]
        bias = params[-2]
        leak = params[-1]
        logits = bias + np.bincount(
            sentence_ids, weights[feature_ids], len(matched_ids)
        )
        hazard = (
            _softplus(leak)
            + unmatched_counts * _softplus(bias)
            + np.bincount(bag_ids, _softplus(logits), len(labels))
        )
        grad_hazard = np.where(labels == 1, np.exp(-hazard) / -np.expm1(-hazard), -1.0)
        grad_logits = grad_hazard[bag_ids] * _sigmoid(logits)
        grad_prior = _PULL * (_USUAL_WEIGHT - weights) - _PUSH * p_value_bounds
        grad_weights = grad_prior + np.bincount(
            feature_ids, grad_logits[sentence_ids], len(p_value_bounds)
        )
        grad_bias = (
            1
            + grad_logits.sum()
            + (grad_hazard @ unmatched_counts - _NON_TOXIC_PRIOR_SENTENCES)
            * _sigmoid(bias)
        )
        gradient = np.append(
            grad_weights, [grad_bias, grad_hazard.sum() * _sigmoid(leak)]
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        params += (
            _STEP_SIZE
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        params[:-2] = np.maximum(params[:-2], 0)
    return params


def _softplus(logits):
    """Return ``-log(1 - p)`` for ``p = sigmoid(logits)``. These terms are additive under a noisy-OR."""
    return np.logaddexp(0, logits)


def _sigmoid(logits):
    return np.exp(-np.logaddexp(0, -logits))
