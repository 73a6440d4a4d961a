"""Train a toxicity lexicon from labelled documents.

For each word and stem, Spark counts the toxic and clean documents that contain it, and those that contain it at high
density. The terms most strongly associated with toxic documents by either count become candidates. A non-negative
logistic regression then fits their weights, which downweights words that only co-occur with insults.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    log,
    map_entries,
    monotonically_increasing_id,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from landfall.functions.text import named
from landfall.llm.batches import slice_batches
from landfall.llm.columns import select_id_and_text, let
from landfall.llm.toxicity import (
    EXCEPTION_PHRASES,
    PRIOR_WORDS,
    TextNormalizer,
    Lexicon,
    TermMatcher,
)
from landfall.workspace import materialize, scratch_scope

MAX_EXAMPLES = 100_000
MAX_TERMS = 20_000
MAX_HITS = 5_000_000
STEM_LENGTHS = (3, 5, 7)

# Minimum log-likelihood ratio for a term's association with toxicity to be considered significant.
_MIN_EVIDENCE = 5.0
# Minimum hits per word for a term to count as dense. Long clean texts contain most terms, but at lower frequencies.
_DENSITY_THRESHOLD = 0.005
# A stem is redundant if a single longer term accounts for at least this fraction of its toxic documents.
_TERM_OVERLAP_THRESHOLD = 0.9
_SHINGLE_WORDS = 5
_L2_PENALTY = 5e-4
_L1_PENALTY = 0.003
_STEPS = 400

# Maps the parameter vector (weights followed by the bias) to the gradient of the logistic loss.
_GradientFn = Callable[[np.ndarray], np.ndarray]


def learn_lexicon(
    docs_df: DataFrame,
    labels_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    exceptions: Sequence[str] = EXCEPTION_PHRASES,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    max_hits: int = MAX_HITS,
) -> Lexicon:
    """Train a lexicon that separates toxic (label 1) from clean (label 0) documents using only their text.

    Training samples at most `max_examples` labelled documents by id hash and selects at most `max_terms` terms.
    Examples are deduplicated by text and by id. Null ids and labels are ignored, and an id with conflicting labels is
    treated as toxic. If either class is missing, the lexicon has no terms; with no examples, it flags nothing as toxic.

    A hit is a (term, example) match. Up to about `max_hits` hits are collected and fitted on the driver. Larger sets
    stay in shared scratch storage and are read by tasks on every iteration, which is slower but drops no terms or
    examples.
    """
    texts_df = select_id_and_text(docs_df, id_col, text_col)
    typed_labels_df = labels_df.select(
        named(id_col).cast("bigint").alias("doc_id"),
        named(label_col).cast("boolean").alias("toxic"),
    )
    valid_labels_df = (
        typed_labels_df.dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts_df, "doc_id", "left_semi")
    )
    sample_df = valid_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    with scratch_scope():
        examples_df = _deduplicate_examples(
            texts_df.join(broadcast(sample_df), "doc_id")
        )
        n_examples, n_toxic = examples_df.agg(
            F.count("toxic"), count_if("toxic")
        ).first()
        if not 0 < n_toxic < n_examples:
            return Lexicon(
                {},
                float(np.log((n_toxic + 0.5) / (n_examples - n_toxic + 1))),
                exceptions,
            )
        terms = _select_candidate_terms(examples_df, n_toxic / n_examples, max_terms)
        features_df = _extract_features(examples_df, list(terms), exceptions)
        if sum(terms.values()) <= max_hits:
            gradient_fn = _make_local_gradient(features_df.toArrow().sort_by("doc_id"))
        else:
            gradient_fn = _make_distributed_gradient(materialize(features_df, "hits"))
        weights, bias = _fit_logistic_regression(gradient_fn, len(terms))
    return Lexicon(
        {term: weight for term, weight in zip(terms, weights.tolist()) if weight > 0},
        bias,
        exceptions,
    )


def _deduplicate_examples(examples_df: DataFrame) -> DataFrame:
    """Materialize and deduplicate examples by label and MinHash, which catches most near-duplicates, then by id.

    Otherwise, every word in a heavily duplicated toxic text would appear significant. The number of selected row ids
    is bounded by the sample size, so they are collected and broadcast.
    """

    def compute_minhash(words: Column) -> Column:
        return array_min(
            transform(
                words, lambda _, i: xxhash64(F.slice(words, i + 1, _SHINGLE_WORDS))
            )
        )

    indexed_df = materialize(
        examples_df.withColumn("row_no", monotonically_increasing_id()), "examples"
    )
    sort_key = struct("doc_id", xxhash64("text").alias("digest"), "row_no")
    unique_texts_df = indexed_df.groupBy(
        "toxic", let(split("text", " "), compute_minhash)
    ).agg(F.min(sort_key).alias("first"))
    selected_ids_df = (
        unique_texts_df.groupBy("first.doc_id")
        .agg(F.min("first").alias("first"))
        .select("first.row_no")
    )
    local_ids_df = indexed_df.sparkSession.createDataFrame(
        selected_ids_df.toArrow(), selected_ids_df.schema
    )
    return indexed_df.join(broadcast(local_ids_df), "row_no", "left_semi").drop(
        "row_no"
    )


def _select_candidate_terms(
    examples_df: DataFrame, base_rate: float, max_terms: int
) -> dict[str, int]:
    """Return the top terms and their document frequencies, ordered by descending log-likelihood ratio."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalizer = TextNormalizer()
        for batch in slice_batches(batches, "text"):
            counters = {is_dense: (Counter(), Counter()) for is_dense in (False, True)}
            for text, is_toxic in zip(
                batch["text"].to_pylist(), batch["toxic"].to_pylist()
            ):
                for terms, (doc_freq, toxic_freq) in zip(
                    _extract_terms(normalizer.words(text)), counters.values()
                ):
                    doc_freq.update(terms)
                    toxic_freq.update(terms if is_toxic else ())
            for is_dense, (doc_freq, toxic_freq) in counters.items():
                if doc_freq:
                    counts = {
                        "n": list(doc_freq.values()),
                        "n_toxic": [toxic_freq.get(term, 0) for term in doc_freq],
                    }
                    yield pa.record_batch(
                        {
                            "term": list(doc_freq),
                            "is_dense": [is_dense] * len(doc_freq),
                            **counts,
                        }
                    )

    partial_df = examples_df.mapInArrow(
        count_terms, "term string, is_dense boolean, n bigint, n_toxic bigint"
    )
    counts_df = partial_df.groupBy("term", "is_dense").agg(
        F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic")
    )
    rate = col("n_toxic") / col("n")
    kl_divergence = rate * log(rate / base_rate) + zeroifnull(
        (1 - rate) * log((1 - rate) / (1 - base_rate))
    )
    log_likelihood_ratio = when(
        rate > base_rate + (1 - base_rate) / 4, col("n") * kl_divergence
    )
    scored_df = counts_df.filter(col("n_toxic") > 0).withColumn(
        "evidence", log_likelihood_ratio
    )
    terms_df = scored_df.groupBy("term").agg(
        *(F.max(name).alias(name) for name in ("n", "n_toxic", "evidence"))
    )
    top_terms = (
        terms_df.filter(col("evidence") >= _MIN_EVIDENCE)
        .orderBy(desc("evidence"), "term")
        .take(max_terms)
    )
    overbroad_stems = _find_overbroad_stems(
        {row.term: row.n_toxic for row in top_terms}
    )
    return {row.term: row.n for row in top_terms if row.term not in overbroad_stems}


def _extract_terms(words: Sequence[str]) -> tuple[list[str], list[str]]:
    """Return a text's distinct words and stems, and the subset that meets the density threshold."""
    term_counts = Counter(words)
    term_counts.update(
        [
            word[:length] + "*"
            for length in STEM_LENGTHS
            for word in words
            if len(word) >= length
        ]
    )
    min_count = _DENSITY_THRESHOLD * (len(words) + PRIOR_WORDS)
    return list(term_counts), [
        term for term, count in term_counts.items() if count >= min_count
    ]


def _find_overbroad_stems(n_toxic: Mapping[str, int]) -> set[str]:
    """Find stems whose signal comes from one longer term. For example, `tra*` from `trash` would also flag `train`."""
    pairs = (
        (term.rstrip("*")[:length] + "*", term)
        for term in n_toxic
        for length in STEM_LENGTHS
    )
    return {
        stem
        for stem, term in pairs
        if stem != term
        and n_toxic[term] >= _TERM_OVERLAP_THRESHOLD * n_toxic.get(stem, 0)
    }


def _extract_features(
    examples_df: DataFrame, terms: Sequence[str], exceptions: Sequence[str]
) -> DataFrame:
    """Return each example's id, label and matched term strengths."""

    @arrow_udf("map<int, double>")
    def compute_strengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = TermMatcher(terms, exceptions)
        for texts in batches:
            yield pa.array(
                [matcher.strengths(text.as_py()) for text in texts],
                pa.map_(pa.int32(), pa.float64()),
            )

    return examples_df.select(
        "doc_id", "toxic", map_entries(compute_strengths("text")).alias("hits")
    )


def _make_local_gradient(features: pa.Table) -> _GradientFn:
    """Build a function that computes the loss gradient over in-memory examples."""
    hits = features["hits"].combine_chunks()
    row_indices = np.repeat(np.arange(len(hits)), hits.value_lengths().to_numpy())
    term_ids, strengths = (field.to_numpy() for field in hits.flatten().flatten())
    labels = features["toxic"].to_numpy()

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        log_odds = params[-1] + np.bincount(
            row_indices, params[term_ids] * strengths, len(labels)
        )
        errors = (1 + np.tanh(log_odds / 2)) / 2 - labels
        return np.append(
            np.bincount(term_ids, errors[row_indices] * strengths, len(params) - 1),
            errors.sum(),
        )

    return compute_gradient


def _make_distributed_gradient(features_df: DataFrame) -> _GradientFn:
    """Build a function that computes the loss gradient over materialized examples by summing partition gradients."""

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            gradients = (
                _make_local_gradient(pa.table(batch))(params) for batch in batches
            )
            yield pa.record_batch({"slope": [sum(gradients, np.zeros_like(params))]})

        return sum(
            (
                row.slope
                for row in features_df.mapInArrow(
                    sum_partition, "slope array<double>"
                ).collect()
            ),
            0 * params,
        )

    return compute_gradient


def _fit_logistic_regression(
    gradient_fn: _GradientFn, n_terms: int
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with an elastic-net penalty and non-negative weights using Rprop."""
    params = np.zeros(n_terms + 1)
    step_sizes = np.full(n_terms + 1, 0.1)
    prev_gradient = np.zeros(n_terms + 1)
    weights = params[:-1]
    for _ in range(_STEPS):
        loss_gradient = gradient_fn(params)
        weight_gradient = loss_gradient[:-1] + _L2_PENALTY * weights + _L1_PENALTY
        gradient = np.append(
            np.where((weights > 0) | (weight_gradient < 0), weight_gradient, 0),
            loss_gradient[-1],
        )
        gradient_product = gradient * prev_gradient
        step_sizes = (
            step_sizes
            * np.select([gradient_product > 0, gradient_product < 0], [1.2, 0.5], 1)
        ).clip(1e-6, 5)
        prev_gradient = np.where(gradient_product < 0, 0, gradient)
        params -= np.sign(prev_gradient) * step_sizes
        weights.clip(min=0, out=weights)
    return weights, float(params[-1])
