"""Score rows for anomalies against a trusted reference table.

Each row is described by features, such as the format of a name or the state given the city. The model counts each
feature value in the reference table. A value's score is its surprisal in excess of the feature's entropy, in bits, so
high-entropy features contribute little and deviations from a consistent pattern contribute a lot. One anomaly often
affects several features of a column, so a row's score sums only the highest-scoring feature of each column.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    get,
    greatest,
    length,
    lit,
    log2,
    max_by,
    regexp_replace,
    rint,
    stack,
    struct,
    when,
    xxhash64,
)

from landfall.operators.groups import with_lookup
from landfall.workspace import materialize

# Pseudocount for values that do not occur in the reference table.
UNSEEN_COUNT = 0.5


@dataclass(frozen=True)
class Feature:
    """A feature of one `column`. Its `value` is scored among rows with the same `given`, or all rows if unset."""

    column: str
    value: Column
    given: Column | None = None


def text_shape(text: Column) -> Column:
    """Collapse each run of uppercase letters, lowercase letters and digits to `A`, `a` and `9` respectively.

    Words in caseless scripts are treated as capitalized, so names are not flagged just because of their script.
    """
    masked_text = regexp_replace(
        text, r"(?<=\p{Lo})[\p{Lo}\p{Lm}\p{M}]+|[\p{Ll}\p{M}]+", "a"
    )
    return regexp_replace(
        regexp_replace(masked_text, r"[\p{Lu}\p{Lo}]+", "A"), r"\p{Nd}+", "9"
    )


def length_bucket(text: Column) -> Column:
    """Bucket text length on a log2 scale."""
    return ceil(log2(length(text) + 1))


@dataclass(frozen=True)
class AnomalyModel:
    """Holds feature value `counts` and the row-weighted mean log count (`typical`) for each feature and context.

    Both tables are keyed by 64-bit hashes, so each scoring join uses a single integer key.
    """

    traits: Mapping[str, Feature]
    counts: DataFrame
    contexts: DataFrame

    @classmethod
    def fit(
        cls, reference_df: DataFrame, features: Mapping[str, Feature]
    ) -> "AnomalyModel":
        """Fit the model by counting feature values in `reference_df`."""
        counts_df = materialize(
            _explode_features(reference_df, features, [])
            .groupBy("context", "value")
            .count(),
            "traits",
        )
        mean_log_count = (F.sum(col("count") * log2("count")) / F.sum("count")).alias(
            "typical"
        )
        return cls(
            features,
            counts_df.drop("context"),
            counts_df.groupBy("context").agg(mean_log_count),
        )

    def score(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return each row's `score` in bits and its top contributing feature as `top_trait` (null for a zero score)."""
        features_df = _explode_features(df, self.traits, key_cols)
        row_key = struct(*key_cols)
        features_df = with_lookup(
            with_lookup(features_df, self.contexts, ["context"], row_key),
            self.counts,
            ["value"],
            row_key,
        )
        excess_bits = col("typical") - log2(coalesce("count", lit(UNSEEN_COUNT)))
        scored_df = features_df.withColumn(
            "cost", rint(greatest(excess_bits, lit(0.0)) * 100).cast("bigint")
        )
        sort_key = when(
            col("cost") > 0, col("cost") * len(self.traits) - col("trait_no")
        )
        feature_ids_by_column = defaultdict(list)
        for feature_id, feature in enumerate(self.traits.values()):
            feature_ids_by_column[feature.column].append(feature_id)
        column_scores = (
            when(col("trait_no").isin(ids), col("cost"))
            for ids in feature_ids_by_column.values()
        )
        return scored_df.groupBy(*key_cols).agg(
            (sum(map(F.max, column_scores)) / 100).alias("score"),
            get(lit(list(self.traits)), max_by("trait_no", sort_key)).alias(
                "top_trait"
            ),
        )


def with_anomaly_rank(scores_df: DataFrame) -> DataFrame:
    """Add `anomaly_rank`, starting at 1 for the highest `score`. Tied scores share a rank.

    Scores are rounded to 0.01 bits, so their histogram is small regardless of row count. Only the histogram is sorted.
    """
    scores_df = materialize(scores_df, "scores")
    n_higher = F.sum("count").over(Window.orderBy(desc("score"))) - col("count")
    ranks_df = (
        scores_df.groupBy("score")
        .count()
        .select("score", (n_higher + 1).alias("anomaly_rank"))
    )
    return with_lookup(
        scores_df, ranks_df, ["score"], struct(*scores_df.columns)
    ).select(*scores_df.columns, "anomaly_rank")


def _explode_features(
    df: DataFrame, features: Mapping[str, Feature], key_cols: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and feature, with `trait_no`, a `context` hash and a per-context `value` hash."""
    hashes = {}
    for i, feature in enumerate(features.values()):
        context = xxhash64(
            lit(i), lit(None) if feature.given is None else feature.given
        )
        hashes |= {
            f"context_{i}": context,
            f"value_{i}": xxhash64(context, feature.value),
        }
    stack_args = [
        arg
        for i in range(len(features))
        for arg in (lit(i), f"context_{i}", f"value_{i}")
    ]
    stacked = stack(lit(len(features)), *stack_args).alias(
        "trait_no", "context", "value"
    )
    return df.withColumns(hashes).select(*key_cols, stacked)
