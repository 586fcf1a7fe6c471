"""A toxicity classifier trained only on confirmed toxic examples and unlabelled text.

Moderation yields confirmed positives, but rarely reliable negatives. Unlabelled text is a mixture
with a known fraction of toxic documents, the class prior, so the risk on clean text can be
estimated as the risk on unlabelled text minus the prior-weighted risk on toxic text. A flexible
model drives this estimate below zero by overfitting; non-negative positive-unlabelled learning
(Kiryo et al., 2017) prevents that.

The model is linear in a document's log-scaled word stem counts. There is no length normalization,
so a few insults count as much in a long document as in a short one.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.arrow import to_contiguous_array, concat_ranges, to_numpy
from footfall.functions.columns import ColumnOrName
from footfall.llm.batches import (
    limit_arrow_batch_size,
    map_texts,
    sanitize_text,
    split_words,
    text_chunks,
)
from footfall.llm.numerics import mix64, sigmoid, span_hashes
from footfall.llm.rows import fetch_documents, has_duplicates, text_hash
from footfall.operators.sums import CHUNK_SCHEMA, collect_totals, to_chunks
from footfall.plans.checkpoints import checkpoint

THRESHOLD = 0.3

# A word's stems are its prefixes of these lengths, plus the whole word with an end marker.
_STEM_LENGTHS = (4, 5, 6, 7)
_END_MARK = "$"
# Feature hashing and Bloom filter sizes are fixed, regardless of how many stems are selected.
_WEIGHT_SLOTS = 1 << 20
_FILTER_BITS = 1 << 23
_BITS_PER_STEM = 3


@dataclass(frozen=True)
class ToxicityTraining:
    """Training configuration. Training uses all distinct texts, without sampling.

    A stem is selected as a feature if its log likelihood ratio for being more frequent in toxic
    text is at least ``min_evidence`` and its estimated precision is at least ``min_precision``.
    Texts with the same counts of these stems are grouped. Spark aggregates each step's gradient
    over the groups, unless they have at most ``local_entries`` entries in total, in which case they
    are collected to the driver. Both paths give the same result.

    The penalty on a weight w is ``lasso * w + ridge * w**2 / 2``, in units of one missed confirmed
    example. The L1 term drops uninformative stems. The L2 term keeps a rare stem from dominating
    based on a few examples, and spreads weight across insults that tend to co-occur.
    """

    local_entries: int = 4_000_000
    min_evidence: float = 4.0
    min_precision: float = 0.6
    lasso: float = 0.05
    ridge: float = 0.3
    steps: int = 300
    step_size: float = 0.1


class StemFeatures(NamedTuple):
    """The selected stems in bounded space: packed Bloom filter ``bits`` and weight ``slots``."""

    bits: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, stems: DataFrame) -> "StemFeatures":
        """Hash a DataFrame of stems, collecting only the bounded set of distinct hash positions."""

        def hash_batches(batches):
            for batch in batches:
                slots, bits = _hash_stems(batch["stem"])
                yield pa.record_batch({"place": np.append(bits, _FILTER_BITS + slots)})

        positions = to_numpy(
            stems.mapInArrow(hash_batches, "place long").distinct().toArrow()["place"]
        )
        is_set = np.zeros(_FILTER_BITS + _WEIGHT_SLOTS, bool)
        is_set[positions] = True
        return cls(
            np.packbits(is_set[:_FILTER_BITS]), np.flatnonzero(is_set[_FILTER_BITS:])
        )

    def numbers(self, stems: pa.Array) -> np.ndarray:
        """Return each stem's index in the weight vector, or -1 if it has no weight."""
        slots, bits = _hash_stems(stems)
        matches = np.flatnonzero((self.bits[bits >> 3] & 128 >> (bits & 7)).all(axis=0))
        matches = matches[np.isin(slots[matches], self.slots)]
        indices = np.full(len(stems), -1)
        indices[matches] = np.searchsorted(self.slots, slots[matches])
        return indices


class _IncidenceMatrix(NamedTuple):
    """A sparse document-term matrix of ``count`` texts, as distinct (row, stem) pairs in row order.

    Each value in ``strengths`` is log2(1 + occurrences), so 1 for a stem that occurs once.
    """

    rows: np.ndarray
    stems: np.ndarray
    strengths: np.ndarray
    count: int

    def scores(self, weights: np.ndarray, bias: float) -> np.ndarray:
        weighted_sums = np.bincount(
            self.rows, weights[self.stems] * self.strengths, self.count
        )
        return sigmoid(weighted_sums + bias)


class _Groups(NamedTuple):
    """Texts grouped by feature vector, with each group's estimated toxic and clean fractions."""

    found: _IncidenceMatrix
    toxic: np.ndarray
    clean: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch) -> "_Groups":
        stem_lists = to_contiguous_array(batch["stems"])
        columns = pc.list_parent_indices(stem_lists), *stem_lists.flatten().flatten()
        matrix = _IncidenceMatrix(*map(to_numpy, columns), len(stem_lists))
        return cls(matrix, to_numpy(batch["toxic"]), to_numpy(batch["clean"]))

    def risk_sums(self, params: np.ndarray) -> np.ndarray:
        """Return the clean-text risk, its gradient and the toxic-text risk gradient as one array."""
        matrix = self.found
        scores = self.found.scores(params[:-1], params[-1])
        sums = [[self.clean @ scores**2]]
        for errors in (self.clean * scores, self.toxic * (scores - 1)):
            logit_grads = 2 * errors * scores * (1 - scores)
            entry_grads = logit_grads[matrix.rows] * matrix.strengths
            sums += [
                np.bincount(matrix.stems, entry_grads, len(params) - 1),
                [logit_grads.sum()],
            ]
        return np.concatenate(sums)


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over hashed stems."""

    features: StemFeatures
    weights: np.ndarray
    bias: float

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that the full text is toxic."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                _find_stems(texts, self.features)[0].scores(self.weights, self.bias)
            )

        return map_texts(predict_proba, pa.float64(), text)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` in [0, 1] and ``predicted``, which is 1 at or above ``threshold``, else 0.

    Each row is scored independently on its full text, so duplicate rows get the same score and
    nulls elsewhere have no effect. Null or empty text scores the same as text with no known stems.
    Existing columns are preserved unless they share an output's name. Empty input yields no rows.
    """
    scored_df = docs.withColumn("score", model.score("text"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    return docs.filter(model.score("text") < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    config: ToxicityTraining = ToxicityTraining(),
) -> ToxicityModel:
    """Fit a model with ``labels.toxic == 1`` as positives and all of ``docs`` as unlabelled data.

    ``prior`` is the fraction of distinct texts that are toxic. If omitted, it is estimated from the
    labelled texts, which are assumed to be a random sample. This is the only use of label 0. Null
    labels and ids are skipped, and a text with conflicting labels counts as toxic. With no positive
    examples, the model predicts nothing as toxic.
    """
    if prior is not None and not 0 < prior < 1:
        raise ValueError("the prior must lie strictly between 0 and 1")
    hashes = checkpoint(docs.select("doc_id", text_hash()))
    valid_labels = (
        labels.filter(F.col("toxic").isNotNull()).select("doc_id", "toxic").distinct()
    )
    labelled_df = hashes.join(valid_labels, "doc_id").groupBy("text_hash")
    labelled_df = checkpoint(
        labelled_df.agg(F.bool_or(F.col("toxic") == 1).alias("confirmed"))
    )
    if prior is None:
        toxic_count, total_count = labelled_df.agg(
            F.count_if("confirmed"), F.count("*")
        ).first()
        prior = (toxic_count + 0.5) / (total_count + 1)

    corpus = (
        hashes.groupBy("text_hash")
        .agg(has_duplicates())
        .join(labelled_df, "text_hash", "left")
    )
    corpus = checkpoint(corpus.fillna({"confirmed": False}))
    toxic_count, total_count = corpus.agg(F.count_if("confirmed"), F.count("*")).first()
    features = StemFeatures.of(
        _select_predictive_stems(
            docs, corpus, toxic_count / max(total_count, 1), prior, config
        )
    )
    if not len(features.slots):
        return ToxicityModel(features, np.zeros(0), -np.inf)

    featurized_df = docs.select(
        text_hash(), _stem_strengths(features).alias("stems")
    ).distinct()
    toxic_fraction = F.count_if("confirmed") * (prior / toxic_count)
    groups = (
        featurized_df.join(labelled_df, "text_hash", "left")
        .groupBy("stems")
        .agg(
            toxic_fraction.alias("toxic"),
            (F.count("*") / total_count - toxic_fraction).alias("clean"),
        )
    )
    aggregate_risk = _make_risk_aggregator(checkpoint(groups), config.local_entries)
    params = _minimise_risk(
        aggregate_risk, len(features.slots), prior, prior / toxic_count, config
    )
    return ToxicityModel(features, params[:-1], float(params[-1]))


def _select_predictive_stems(
    docs: DataFrame,
    corpus: DataFrame,
    confirmed_fraction: float,
    prior: float,
    config: ToxicityTraining,
) -> DataFrame:
    """Select stems that are far more frequent in confirmed toxic texts than in the whole corpus.

    ``corpus`` has one row per distinct text, with ``text_hash``, ``repeated`` and ``confirmed``.
    """

    def count_stems(batches):
        for batch in batches:
            for is_confirmed in (True, False):
                texts = batch["text"].filter(pc.equal(batch["confirmed"], is_confirmed))
                for matrix, stems in map(_find_stems, text_chunks(texts)):
                    counts = np.bincount(matrix.stems, minlength=len(stems))
                    columns = [stems, counts * is_confirmed, counts]
                    yield pa.record_batch(columns, ["stem", "toxic", "unlabelled"])

    keys = corpus.withColumnRenamed("text_hash", "key")
    texts = fetch_documents(docs.select("text"), keys, text_hash().alias("key"))
    texts = texts.select("confirmed", sanitize_text("row.text").alias("text"))
    limit_arrow_batch_size()
    counts = texts.mapInArrow(count_stems, "stem string, toxic long, unlabelled long")
    observed = F.sum("toxic")
    expected = (F.sum("unlabelled") + 1) * confirmed_fraction
    log_likelihood_ratio = observed * F.log(F.try_divide(observed, expected)) - (
        observed - expected
    )
    return (
        counts.groupBy("stem")
        .agg(
            log_likelihood_ratio.alias("evidence"),
            F.try_divide(prior * observed, expected).alias("precision"),
        )
        .filter(F.col("evidence") >= config.min_evidence)
        .filter(F.col("precision") >= max(config.min_precision, prior))
        .select("stem")
    )


def _make_risk_aggregator(
    groups: DataFrame, max_local_entries: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function computing ``_Groups.risk_sums`` over ``groups``, on the driver if small."""
    if groups.agg(F.sum(F.size("stems") + 1)).first()[0] <= max_local_entries:
        return _Groups.of(groups.toArrow()).risk_sums

    def aggregate_distributed(params: np.ndarray) -> np.ndarray:
        def aggregate_partition(batches):
            sums = (_Groups.of(batch).risk_sums(params) for batch in batches)
            yield to_chunks(0, sum(sums, np.zeros(1 + 2 * len(params))))

        return collect_totals(groups.mapInArrow(aggregate_partition, CHUNK_SCHEMA))[0]

    return aggregate_distributed


def _minimise_risk(
    aggregate_risk: Callable[[np.ndarray], np.ndarray],
    num_features: int,
    prior: float,
    example_weight: float,
    config: ToxicityTraining,
) -> np.ndarray:
    """Fit ``num_features`` weights and the bias with full-batch Adam on the non-negative risk.

    The loss is the squared error of the probability. It is bounded, so no single example can drag
    the estimate down, and its minimum is a calibrated score. Weights are kept non-negative and the
    bias is capped, so stems can only raise a score and a text without any scores at most the prior.
    """
    prior_log_odds = np.log(prior / (1 - prior))
    params = np.append(np.zeros(num_features), prior_log_odds)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, config.steps + 1):
        sums = aggregate_risk(params)
        clean_grad, toxic_grad = sums[1 : 1 + 2 * len(params)].reshape(2, -1)
        # The true clean-text risk cannot be negative, so undo such overfitting by gradient ascent.
        gradient = clean_grad + toxic_grad if sums[0] >= 0 else -clean_grad
        gradient[:-1] += (config.lasso + config.ridge * params[:-1]) * example_weight
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
        params -= config.step_size * first_moment / (1 - 0.9**step) / scale
        params = np.append(params[:-1].clip(0), min(params[-1], prior_log_odds))
    return params


def _hash_stems(stems: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the stems' weight slots and Bloom filter bit positions (one row per hash function)."""
    stems = pa.concat_arrays([stems, pa.array([_END_MARK], stems.type)])
    offsets = np.frombuffer(stems.buffers()[1], np.int32, len(stems))
    hashes = [span_hashes(stems.buffers()[2].to_pybytes(), offsets[:-1], offsets[1:])]
    while len(hashes) <= _BITS_PER_STEM:
        hashes.append(mix64(hashes[-1]))
    hash_matrix = np.array(hashes).view(np.int64)
    return hash_matrix[0] & _WEIGHT_SLOTS - 1, hash_matrix[1:] & _FILTER_BITS - 1


def _stem_strengths(features: StemFeatures) -> Column:
    """Encode ``text`` as a sparse vector of (feature index, log-scaled count) structs."""
    entry_type = pa.struct({"stem": pa.int64(), "strength": pa.float64()})

    def featurize(texts: pa.Array) -> pa.Array:
        matrix, _ = _find_stems(texts, features)
        offsets = np.searchsorted(matrix.rows, np.arange(len(texts) + 1))
        entries = pa.StructArray.from_arrays(
            [matrix.stems, matrix.strengths], fields=list(entry_type)
        )
        return pa.ListArray.from_arrays(offsets, entries)

    return map_texts(featurize, pa.list_(entry_type), "text")


def _find_stems(
    texts: pa.Array, features: StemFeatures | None = None
) -> tuple[_IncidenceMatrix, pa.Array | None]:
    """Build the document-term matrix for ``features``, stemming each distinct token only once.

    If ``features`` is None, include all stems and also return the stem vocabulary.
    """
    tokens = split_words(texts)
    token_parts = pc.split_pattern_regex(
        pc.utf8_lower(tokens.vocabulary), r"[^\pL\pM\pN]+"
    )
    words = token_parts.flatten()
    word_token_ids = to_numpy(pc.list_parent_indices(token_parts))
    lengths = to_numpy(pc.utf8_length(words))
    variants = [
        (pc.utf8_slice_codeunits(words, 0, n), lengths >= n) for n in _STEM_LENGTHS
    ]
    variants.append((pc.binary_join_element_wise(words, _END_MARK, ""), lengths > 0))
    stem_strings = pa.concat_arrays([values.filter(mask) for values, mask in variants])
    token_ids = np.concatenate([word_token_ids[mask] for _, mask in variants])

    if features is None:
        encoded = stem_strings.dictionary_encode()
        stems = encoded.dictionary
        stem_ids = to_numpy(encoded.indices)
    else:
        stems = None
        stem_ids = features.numbers(stem_strings)
    token_ids = token_ids[stem_ids >= 0]
    stem_ids = stem_ids[stem_ids >= 0]
    stems_per_token = np.bincount(token_ids, minlength=len(tokens.vocabulary))
    counts = stems_per_token[tokens.ids]
    col_indices = stem_ids[np.argsort(token_ids)][
        concat_ranges(np.cumsum(stems_per_token)[tokens.ids] - counts, counts)
    ]
    pairs, term_counts = np.unique(
        np.repeat(tokens.rows, counts) << 32 | col_indices, return_counts=True
    )
    return (
        _IncidenceMatrix(
            pairs >> 32, pairs & 0xFFFFFFFF, np.log2(1 + term_counts), len(texts)
        ),
        stems,
    )
