"""Logistic regression classifier shared by the risk models."""

from collections.abc import Callable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillbook.sources.scratch import checkpoint

# String features are hashed, so unseen and null values need no vocabulary. There are only dozens of distinct values.
_NUM_HASH_FEATURES = 1 << 12


def fit_classifier(
    train_df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    penalty: float = 1.0,
) -> Callable[[DataFrame], DataFrame]:
    """Fit a classifier for the boolean `label_col` and return a function that adds a `probability` column.

    String and boolean features are categorical; numeric features are linear. `penalty` is an L2 (ridge) term
    whose weight does not grow with the sample size, so small samples are shrunk towards the base rate.
    Identical examples are first aggregated into weighted rows, and the optimiser iterates over those.
    """
    weighted_df = checkpoint(
        train_df.groupBy(
            *feature_cols, col(label_col).cast("double").alias("label")
        ).count()
    )
    n_samples, n_positives = weighted_df.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(sum(count * label), 0)"
    ).first()
    if n_positives in (0, n_samples):
        return lambda df: df.withColumn(
            "probability", lit((n_positives + 0.5) / (n_samples + 1))
        )

    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=penalty / n_samples,
        standardization=False,
        tol=1e-5,
        probabilityCol="chances",
    )
    model = regression.fit(hasher.transform(weighted_df))

    def score(df: DataFrame) -> DataFrame:
        scored = model.transform(hasher.transform(df))
        return scored.select(
            *df.columns, vector_to_array(col("chances"))[1].alias("probability")
        )

    return score
