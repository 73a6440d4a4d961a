"""Impute a nullable column with its mode among rows that have the same feature values."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, struct

from landfall.operators.groups import with_lookup
from landfall.workspace import materialize


@dataclass(frozen=True)
class CommonestValueModel:
    """Predicts the most frequent `label` for each combination of `features`, with a `fallback` for unseen ones.

    The rules are stored in a DataFrame, so high-cardinality features are supported.
    """

    features: Sequence[str]
    rules: DataFrame
    fallback: str | None

    @classmethod
    def fit(
        cls, examples_df: DataFrame, features: Sequence[str], target_col: str
    ) -> "CommonestValueModel":
        """Fit on rows where the string `target_col` is known. Ties resolve deterministically to the smallest value."""
        counts_df = materialize(
            examples_df.groupBy(*features, target_col).count(), "label-counts"
        )
        mode = F.min(struct(-col("count"), col(target_col)))[target_col].alias("label")
        global_mode_df = (
            counts_df.groupBy(target_col).agg(F.sum("count").alias("count")).agg(mode)
        )
        return cls(
            features,
            materialize(counts_df.groupBy(*features).agg(mode), "rules"),
            global_mode_df.first().label,
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as the new column `output_col`. Existing target values are neither read nor changed."""
        label = coalesce("label", lit(self.fallback).cast("string"))
        labelled_df = with_lookup(df, self.rules, self.features, struct(*df.columns))
        return labelled_df.select(*df.columns, label.alias(output_col))


def accuracy(
    predictions_df: DataFrame, prediction_col: str, label_col: str
) -> DataFrame:
    """Return one row with the row count `n_held_out` and the `accuracy` of `prediction_col` against `label_col`."""
    is_correct = col(prediction_col).eqNullSafe(col(label_col)).cast("int")
    return predictions_df.agg(
        count(lit(1)).alias("n_held_out"), avg(is_correct).alias("accuracy")
    )
