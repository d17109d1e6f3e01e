"""Toxicity classifier with a counterfactual fairness penalty on identity terms.

Frequently targeted groups appear mostly in toxic examples, so a naive classifier learns to flag any mention of
them. Counterfactual logit pairing (Garg et al., AIES 2019) swaps the identity terms in labelled sentences and
adds the squared logit difference to the loss. The model here is linear, so that difference depends only on which
features the swap removes and adds, and identical swaps are aggregated before fitting.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import exp, fsum, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count, count_if, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from micspark.llm.arrays import iter_text_blocks
from micspark.llm.rows import encode_utf8
from micspark.scratch import delete_materialized, materialize

# Identity terms grouped by category. Terms within a tuple are interchangeable in counterfactual swaps.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "straight",
        "homosexual",
        "heterosexual",
        "transgender",
        "nonbinary",
    ),
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "protestant",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "protestants",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "latino",
        "hispanic",
        "arab",
        "indigenous",
    ),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "nigerian",
        "german",
        "french",
        "spanish",
        "turkish",
    ),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
)
THRESHOLD = 0.7
MAX_EXAMPLES = 20_000
MAX_FEATURES = 2000

_WORD = re.compile(r"[^\W_]+")
_SENTENCE_END = re.compile(rb"[.!?\n]+")
_STEM_LENGTHS = (4, 5, 6, 7, 8)
_COUNT_BATCH_BYTES = 1024 * 1024
_FEATURE_COUNTS_SCHEMA = pa.schema(
    {"feature": pa.string(), "texts": pa.int64(), "toxic": pa.int64()}
)
_SWAPS_SCHEMA = pa.schema(
    {
        "removed": pa.list_(pa.int32()),
        "added": pa.list_(pa.int32()),
        "weight": pa.float64(),
    }
)
_MAX_SWEEPS = 200
# Chi-square cutoff for feature selection, equivalent to a p-value of about 1e-5.
_SIGNIFICANCE_THRESHOLD = 20.0
# Log ratio of a feature's toxic to non-toxic rate at which the ridge penalty is applied unscaled.
_STRONG_EVIDENCE = 4.0


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression over binary word and word-stem features."""

    weights: Mapping[str, float]
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Null or empty text is scored by the intercept alone."""
        stems = {feature[: _STEM_LENGTHS[0]] for feature in self.weights}

        def predict_probability(text: bytes) -> float:
            candidate_words = [
                word for word in _words(text) if word[: _STEM_LENGTHS[0]] in stems
            ]
            logit = self.intercept + fsum(
                self.weights.get(feature, 0.0)
                for feature in _extract_features(candidate_words)
            )
            return 1 / (1 + exp(min(-logit, 700)))

        return _apply_text_udf(predict_probability, encode_utf8(text), pa.float64())


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing: float = 20.0,
    ridge: float = 0.5,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled 0 or 1 in ``labels``.

    Other labels and null ids are ignored. Conflicting labels resolve to toxic, and duplicate ids keep the
    lexicographically greatest text. If either class is missing, the model predicts the smoothed base rate.

    Training uses a hash sample of at most ``max_examples`` ids, balanced class weights, and at most ``max_features``
    features significantly associated with toxicity. Weights are non-negative, so padding an insult with harmless
    text cannot lower its score. ``pairing`` is the weight of one sentence's counterfactuals relative to one labelled
    example. ``ridge`` is the L2 penalty, which is scaled up sharply for features that also occur in non-toxic texts.
    """
    texts_df = docs.select(id_column, text_column).toDF("id", "text")
    sample_df = _sample_labeled_texts(
        texts_df,
        labels.select(id_column, label_column).toDF("id", "label"),
        max_examples,
    )
    num_examples, num_toxic = sample_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    features = (
        _select_features(sample_df, num_examples, num_toxic, max_features)
        if 0 < num_toxic < num_examples
        else {}
    )
    if not features:
        return ToxicityModel({}, log((num_toxic + 1) / (num_examples - num_toxic + 1)))

    vocab = {feature: index for index, feature in enumerate(features)}
    feature_indices = _apply_text_udf(
        lambda text: sorted(_get_feature_indices(_words(text), vocab)),
        col("text"),
        pa.list_(pa.int32()),
    )
    examples = (
        sample_df.groupBy(feature_indices.alias("present"), "label")
        .count()
        .orderBy("present", "label")
        .toArrow()
    )
    swaps = (
        _build_identity_swaps(sample_df, vocab, identity_terms)
        .orderBy("removed", "added")
        .toArrow()
    )
    delete_materialized(sample_df)
    l2_penalties = ridge * (_STRONG_EVIDENCE / np.array(list(features.values()))) ** 4
    weights, intercept = _minimise_loss(examples, swaps, pairing, l2_penalties)
    return ToxicityModel(
        {name: weight for name, weight in zip(features, weights.tolist()) if weight},
        intercept,
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the documents scoring below ``threshold``, keeping all columns. Rows are scored independently."""
    return docs.where(model.score(text_column) < threshold)


def _apply_text_udf(
    func: Callable[[bytes], object], text: Column, return_type: pa.DataType
) -> Column:
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], return_type)

    return arrow_udf(apply, from_arrow_type(return_type))(text)


def _words(text: bytes) -> set[str]:
    return set(_WORD.findall(text.decode(errors="replace").lower()))


def _extract_features(words: Iterable[str]) -> set[str]:
    """Return the words plus prefix features such as ``stup*``, which inflected forms share."""
    return {
        *words,
        *(
            word[:length] + "*"
            for word in words
            for length in _STEM_LENGTHS
            if len(word) >= length
        ),
    }


def _get_feature_indices(words: Iterable[str], vocab: Mapping[str, int]) -> set[int]:
    return {vocab[feature] for feature in _extract_features(words) if feature in vocab}


def _sample_labeled_texts(
    texts_df: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return a hash sample of ``label, text`` rows. Ids are sampled first, so only the sampled texts are shuffled."""
    valid_labels = labels.withColumn("label", col("label").try_cast("double")).where(
        "id IS NOT NULL AND label IN (0, 1)"
    )
    sampled_labels = (
        valid_labels.groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )
    examples = (
        texts_df.join(broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(F.max(encode_utf8("text")).alias("text"))
    )
    return materialize(examples.select("label", "text"), "examples")


def _select_features(
    sample_df: DataFrame, num_examples: int, num_toxic: int, max_features: int
) -> dict[str, float]:
    """Select the features most associated with toxicity by chi-square, mapped to their toxic/non-toxic log ratio."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in iter_text_blocks(batches, _COUNT_BATCH_BYTES):
            doc_counts, toxic_counts = Counter(), Counter()
            for text, label in zip(texts, block["label"].to_pylist()):
                doc_counts.update(features := _extract_features(_words(text)))
                toxic_counts.update(features if label else ())
            columns = [
                list(doc_counts),
                list(doc_counts.values()),
                [toxic_counts[feature] for feature in doc_counts],
            ]
            yield pa.record_batch(columns, schema=_FEATURE_COUNTS_SCHEMA)

    counts_df = (
        sample_df.mapInArrow(count_features, from_arrow_schema(_FEATURE_COUNTS_SCHEMA))
        .groupBy("feature")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    )
    base_rate = num_toxic / num_examples
    doc_count = col("texts")
    toxic_count = col("toxic")
    residual = toxic_count - doc_count * base_rate
    chi_square = (
        residual
        * residual
        * num_examples
        / (doc_count * (num_examples + 1 - doc_count) * base_rate * (1 - base_rate))
    )
    log_ratio = F.log(
        (toxic_count / base_rate + 0.5)
        / ((doc_count - toxic_count) / (1 - base_rate) + 0.5)
    )
    significant_df = counts_df.where(
        (toxic_count > 1) & (residual > 0) & (chi_square > _SIGNIFICANCE_THRESHOLD)
    )
    return dict(
        significant_df.orderBy(chi_square.desc(), "feature")
        .select("feature", log_ratio)
        .take(max_features)
    )


def _build_identity_swaps(
    sample_df: DataFrame,
    vocab: Mapping[str, int],
    identity_terms: Sequence[Sequence[str]],
) -> DataFrame:
    """Return the feature indices ``removed`` and ``added`` by swapping an identity term in a sentence.

    Each term in each sentence is swapped for all of its substitutes, whose ``weight`` values sum to one.
    """
    substitutes = {
        term: [other for other in group if other != term]
        for group in identity_terms
        for term in group
    }

    def iter_swaps(text: bytes) -> Iterator[dict[str, list[int] | float]]:
        for words in (
            []
            if _words(text).isdisjoint(substitutes)
            else map(_words, _SENTENCE_END.split(text))
        ):
            for term in words & substitutes.keys():
                context, weight = _get_feature_indices(words - {term}, vocab), 1 / len(
                    substitutes[term]
                )
                before = _get_feature_indices({term}, vocab) - context
                for after in (
                    _get_feature_indices({other}, vocab) - context
                    for other in substitutes[term]
                ):
                    yield {
                        "removed": sorted(before - after),
                        "added": sorted(after - before),
                        "weight": weight,
                    }

    def iter_swap_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for text in (text.as_py() for batch in batches for text in batch["text"]):
            if rows := list(iter_swaps(text)):
                yield pa.RecordBatch.from_pylist(rows, _SWAPS_SCHEMA)

    swaps = sample_df.select("text").mapInArrow(
        iter_swap_batches, from_arrow_schema(_SWAPS_SCHEMA)
    )
    return swaps.groupBy("removed", "added").agg(
        F.round(F.sum("weight"), 6).alias("weight")
    )


def _minimise_loss(
    examples: pa.Table, swaps: pa.Table, pairing: float, l2_penalties: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and an intercept by coordinate descent with clipped Newton steps."""
    num_features, labels, counts = (
        len(l2_penalties),
        examples["label"].to_numpy().astype(int),
        examples["count"].to_numpy(),
    )
    class_sizes = np.bincount(labels, counts)
    counts = counts * class_sizes.max() / class_sizes[labels]
    example_rows = _rows_by_feature(examples["present"], num_features)
    removal_rows, addition_rows = (
        _rows_by_feature(swaps[column], num_features) for column in ("removed", "added")
    )
    swap_weights = pairing * swaps["weight"].to_numpy()
    weights, intercept = np.zeros(num_features), 0.0
    logits, logit_diffs = np.zeros(len(labels)), np.zeros(len(swaps))

    def compute_derivatives(rows: np.ndarray | slice) -> tuple[float, float]:
        probs = (1 + np.tanh(logits[rows] / 2)) / 2
        return (
            counts[rows] @ (probs - labels[rows]),
            counts[rows] @ (probs * (1 - probs)) + 1e-9,
        )

    for _ in range(_MAX_SWEEPS):
        gradient, hessian = compute_derivatives(slice(None))
        max_step = abs(step := min(max(-gradient / hessian, -1), 1))
        intercept += step
        logits += step
        for feature, (rows, removed, added) in enumerate(
            zip(example_rows, removal_rows, addition_rows)
        ):
            gradient, hessian = compute_derivatives(rows)
            gradient = gradient + l2_penalties[feature] * weights[feature]
            hessian = hessian + l2_penalties[feature]
            if len(removed) or len(added):
                gradient += (
                    swap_weights[removed] @ logit_diffs[removed]
                    - swap_weights[added] @ logit_diffs[added]
                )
                hessian += swap_weights[removed].sum() + swap_weights[added].sum()
            if step := min(max(-gradient / hessian, -1, -weights[feature]), 1):
                weights[feature] += step
                logits[rows] += step
                logit_diffs[removed] += step
                logit_diffs[added] -= step
                max_step = max(max_step, abs(step))
        if max_step < 0.005:
            break
    return weights, float(intercept)


def _rows_by_feature(
    feature_lists: pa.ChunkedArray, num_features: int
) -> list[np.ndarray]:
    """Build an inverted index from each feature to the indices of the rows that contain it."""
    list_array = feature_lists.combine_chunks()
    feature_ids = list_array.flatten().to_numpy()
    row_ids = list_array.value_parent_indices().to_numpy()
    return np.split(
        row_ids[feature_ids.argsort(kind="stable")],
        np.bincount(feature_ids, minlength=num_features).cumsum()[:-1],
    )
