"""Two-stage language identification: predict the family, then the language within it.

Both stages use voting among one-vs-one linear support vector machines (SVMs) on hashed character
n-grams. An SVM that only separates Spanish from Portuguese can concentrate its weights on the few
n-grams that distinguish them, and no SVM is trained for a pair of unrelated languages.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions.arrow import to_numpy, l2_normalize_rows
from footfall.functions.columns import ColumnOrName, lookup
from footfall.functions.randomness import random_index
from footfall.llm.batches import map_texts
from footfall.llm.numerics import fit_calibration
from footfall.llm.rows import attach_sample_texts, text_hash
from footfall.operators.groups import top_n_per_group
from footfall.plans.checkpoints import checkpoint
from footfall.sources.tables import create_small_df

UNDETERMINED = "und"

# Language families and their members' ISO 639-1 codes. Any other language is a family of its own.
FAMILIES = {
    "Baltic": "lt lv",
    "Celtic": "br cy ga gd",
    "Dravidian": "kn ml ta te",
    "Germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "Indo-Aryan": "as bn gu hi mr ne pa si ur",
    "Iranian": "fa ku ps tg",
    "Malayo-Polynesian": "id jv mg ms su tl",
    "Romance": "ca es fr gl it la oc pt ro",
    "Semitic": "am ar he mt",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Turkic": "az kk ky tr tt uz",
    "Uralic": "et fi hu",
}

_FEATURE_BITS = 12
_LONGEST_NGRAM = 3
# Every Nth text of each class is held out to calibrate an SVM's scores.
_HOLDOUT_DIVISOR = 4
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "family": pa.string()}
)
_CLASSIFIER_KEY_SCHEMA = "scope string, first string, second string"
# Scope of the top-level classifier, which predicts the family.
_ALL_FAMILIES = "*"


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training settings for the language model.

    Each SVM is trained on a hash sample of at most ``texts_per_side`` distinct texts per class.
    ``cost`` (the SVM's C parameter) weighs the squared hinge loss against the margin. Input with
    more than ``max_languages`` labels is rejected to bound the model size.
    """

    texts_per_side: int = 800
    cost: float = 2.0
    max_languages: int = 300


class OneVsOneClassifier(NamedTuple):
    """A voting classifier over the classes in ``names``. Row ``i`` of ``weights`` gives the log
    odds of ``pairs[i, 0]`` against ``pairs[i, 1]``, with the intercept last."""

    names: np.ndarray
    pairs: np.ndarray
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most votes and its probability for each row.

        Ties are broken by probability, then by class order.
        """
        log_odds = np.clip(
            features @ self.weights[:, :-1].T + self.weights[:, -1], -30, 30
        )
        votes = np.zeros((len(features), len(self.names)))
        odds_against = np.zeros_like(votes)
        for (first, second), pair_log_odds in zip(self.pairs, log_odds.T):
            for class_idx, class_log_odds in (
                (first, pair_log_odds),
                (second, -pair_log_odds),
            ):
                votes[:, class_idx] += class_log_odds > 0
                odds_against[:, class_idx] += np.exp(-class_log_odds)
        probabilities = 1 / (1 + odds_against)
        best = np.argmax(votes + probabilities / 2, axis=1)
        return self.names[best], probabilities[np.arange(len(best)), best]


@dataclass(frozen=True)
class LanguageModel:
    """A top-level family classifier plus one language classifier per family."""

    contests: Mapping[str, OneVsOneClassifier]

    def guess(self, text: ColumnOrName) -> Column:
        """Classify the full text into a struct of ``lang_pred``, ``score`` and ``family``."""
        return map_texts(self._guess, _PREDICTION_TYPE, text)

    def _guess(self, texts: pa.Array) -> pa.Array:
        languages = np.full(len(texts), UNDETERMINED, object)
        families = np.full(len(texts), None, object)
        scores = np.zeros(len(texts))
        features = ngram_features(texts)
        if self.contests:
            has_letters = features.any(axis=1)
            families[has_letters], scores[has_letters] = self.contests[
                _ALL_FAMILIES
            ].decide(features[has_letters])
            for family in set(families[has_letters]):
                in_family = families == family
                languages[in_family], lang_scores = self.contests[family].decide(
                    features[in_family]
                )
                scores[in_family] *= lang_scores
        return pa.array(zip(languages, scores, families), _PREDICTION_TYPE)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``family`` and ``score`` (the probability that both are correct).

    Null texts, texts without letters, and all texts under an empty model get ``und`` with score 0
    and a null family. Each row is classified independently on its full text, so duplicate rows get
    the same result. Other columns are preserved unless they share a name with an output column.
    Empty input returns no rows.
    """
    prediction = model.guess("text")
    return docs.withColumns({name: prediction[name] for name in _PREDICTION_TYPE.names})


def fit_languages(
    labelled: DataFrame,
    families: Mapping[str, str] = FAMILIES,
    config: LanguageTrainingConfig = LanguageTrainingConfig(),
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, skipping rows with no label or no letters.

    The SVMs are trained in parallel, each in its own task.
    """
    valid_docs = labelled.where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    distinct_texts = checkpoint(valid_docs.select("lang", text_hash()).distinct())
    lang_counts = (
        distinct_texts.groupBy("lang").count().limit(config.max_languages + 1).collect()
    )
    if len(lang_counts) > config.max_languages:
        raise ValueError(f"more than {config.max_languages} different language labels")
    # Downsample each language first so that a dominant one is not ranked in full in a single task.
    sample_index = random_index(
        lookup("lang", dict(lang_counts)), "language", "text_hash"
    )
    downsampled = distinct_texts.where(sample_index < 1.25 * config.texts_per_side + 20)
    sample = checkpoint(
        top_n_per_group(downsampled, ["lang"], ["text_hash"], config.texts_per_side)
    )
    family_by_lang = {
        code: name for name, codes in families.items() for code in codes.split()
    }
    scopes = _build_scopes(
        {
            row.lang: family_by_lang.get(row.lang, f"{row.lang} alone")
            for row in lang_counts
        }
    )
    texts = attach_sample_texts(labelled, sample.select("text_hash").distinct())
    svm_weights = _train_pairwise_svms(scopes, sample, texts, config)
    return LanguageModel(
        {
            name: _build_classifier(name, sorted(scopes[name]), svm_weights)
            for name in scopes
        }
    )


def _train_pairwise_svms(
    scopes: Mapping[str, Mapping[str, list[str]]],
    sample: DataFrame,
    texts: DataFrame,
    config: LanguageTrainingConfig,
) -> dict[tuple[str, str, str], np.ndarray]:
    """Train one SVM per class pair and return the weights keyed by (scope, first, second).

    A family's training texts are drawn round-robin from its languages.
    """
    assignments = (
        {
            "scope": scope,
            "first": first,
            "second": second,
            "lang": lang,
            "is_first": label == first,
        }
        for scope, classes in scopes.items()
        for first, second in combinations(sorted(classes), 2)
        for label in (first, second)
        for lang in classes[label]
    )
    schema = StructType.fromDDL(
        f"{_CLASSIFIER_KEY_SCHEMA}, lang string, is_first boolean"
    )
    pair_samples = sample.join(
        create_small_df(sample.sparkSession, assignments, schema), "lang"
    )
    class_keys = ["scope", "first", "second", "is_first"]
    pair_samples = top_n_per_group(
        pair_samples, class_keys, ["rank", "lang"], config.texts_per_side, "place"
    )

    vector = map_texts(_packed_features, pa.binary(), "text")
    examples = pair_samples.join(
        texts.select("text_hash", vector.alias("features")), "text_hash"
    )

    def train(svm_key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["place", "is_first"])
        features = np.frombuffer(b"".join(pdf["features"]), np.float32).reshape(
            len(pdf), -1
        )
        weights = _fit_calibrated_svm(features, pdf["is_first"].to_numpy(), config.cost)
        return pd.DataFrame([(*svm_key, weights)])

    trained = examples.groupBy(*class_keys[:3]).applyInPandas(
        train, f"{_CLASSIFIER_KEY_SCHEMA}, weights array<double>"
    )
    table = trained.toArrow()
    return dict(
        zip(
            zip(*table.select(class_keys[:3]).to_pydict().values()),
            to_numpy(table["weights"]),
        )
    )


def ngram_features(texts: pa.Array) -> np.ndarray:
    """Return an L2-normalized vector per text of square-rooted, hashed character 1- to 3-gram counts.

    Letters are lowercased and all other characters are treated as separators, so a text without
    letters gives a zero vector.
    """
    padded = pc.binary_join_element_wise(
        pc.utf8_lower(texts), " " * (_LONGEST_NGRAM - 1), ""
    )
    code_points = np.frombuffer(
        "".join(padded.to_pylist()).encode("utf-32-le"), np.uint32
    )
    letter_lookup = np.zeros(code_points.max() + 1, np.uint32)
    for code_point in np.flatnonzero(np.bincount(code_points)):
        letter_lookup[code_point] = code_point if chr(code_point).isalpha() else 0
    code_points = letter_lookup[code_points]

    row_offsets = np.repeat(
        np.arange(len(texts)) << _FEATURE_BITS, to_numpy(pc.utf8_length(padded))
    )
    counts = np.zeros(len(texts) << _FEATURE_BITS)
    hashes = np.zeros_like(code_points)
    for lag in range(_LONGEST_NGRAM):
        hashes = (hashes ^ hashes >> 15 ^ np.roll(code_points, lag)) * np.uint32(
            0x9E3779B1
        )
        counts += np.bincount(
            row_offsets + (hashes >> 32 - _FEATURE_BITS), hashes > 0, len(counts)
        )
    return l2_normalize_rows(np.sqrt(counts, dtype=np.float32).reshape(len(texts), -1))


def fit_svm(features: np.ndarray, is_positive: np.ndarray, cost: float) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss and return its weights, with the intercept last.

    Uses dual coordinate descent (Hsieh et al., 2008).
    """
    signed_features = np.column_stack(
        [features, np.ones(len(features), features.dtype)]
    )
    signed_features[~is_positive] *= -1
    regularization = 1 / (2 * cost)
    hessian_diag = (
        np.einsum("ij,ij->i", signed_features, signed_features) + regularization
    )
    weights = np.zeros(signed_features.shape[1], signed_features.dtype)
    duals = np.zeros(len(signed_features))
    rng = np.random.default_rng(0)
    for _ in range(200):
        max_delta = 0.0
        for row in rng.permutation(len(signed_features)):
            gradient = signed_features[row] @ weights - 1 + regularization * duals[row]
            delta = float(max(-duals[row], -gradient / hessian_diag[row]))
            if delta:
                duals[row] += delta
                weights += delta * signed_features[row]
                max_delta = max(max_delta, abs(delta))
        if max_delta < 1e-3:
            break
    return weights.astype(np.float64)


def _packed_features(texts: pa.Array) -> pa.Array:
    return pa.array([row.tobytes() for row in ngram_features(texts)])


def _fit_calibrated_svm(
    features: np.ndarray, is_positive: np.ndarray, cost: float
) -> np.ndarray:
    """Fit an SVM and scale its output to log odds without moving the decision boundary.

    An SVM is overconfident on its own training data, so the scale is fitted on a second SVM's
    margins on a holdout set. If there are too few texts for a holdout, all of them are used for
    both training and calibration.
    """
    weights = fit_svm(features, is_positive, cost)
    holdout = (
        np.where(is_positive, np.cumsum(is_positive), np.cumsum(~is_positive))
        % _HOLDOUT_DIVISOR
        == 0
    )
    if len(set(is_positive[holdout])) == 2:
        calib_weights = fit_svm(features[~holdout], is_positive[~holdout], cost)
    else:
        calib_weights = weights
        holdout = np.ones_like(holdout)
    margins = (
        features[holdout] @ calib_weights[:-1].astype(np.float32) + calib_weights[-1]
    )
    labels = is_positive[holdout]
    slope, _ = fit_calibration(np.append(margins, -margins), np.append(labels, ~labels))
    return weights * max(slope, 1e-6)


def _build_scopes(family_by_lang: Mapping[str, str]) -> dict[str, dict[str, list[str]]]:
    """Map each classifier scope to its classes, and each class to the languages it covers."""
    scopes = {}
    for language, family in family_by_lang.items():
        scopes.setdefault(_ALL_FAMILIES, {}).setdefault(family, []).append(language)
        scopes.setdefault(family, {})[language] = [language]
    return scopes


def _build_classifier(
    scope: str, names: list[str], svm_weights: Mapping[tuple, np.ndarray]
) -> OneVsOneClassifier:
    pairs = list(combinations(range(len(names)), 2))
    weights = [
        svm_weights[scope, names[first], names[second]] for first, second in pairs
    ]
    matrix = np.array(weights, np.float32).reshape(len(pairs), (1 << _FEATURE_BITS) + 1)
    return OneVsOneClassifier(np.array(names, object), np.array(pairs), matrix)
