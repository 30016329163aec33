"""L2-regularised logistic regression, used as an interpretable baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, when

from stallwatch.ml.metrics import log_loss
from stallwatch.ml.sampling import ClassCounts
from stallwatch.operators.reshape import explode_records
from stallwatch.workspace import checkpoint

L2_PENALTY = 0.005

_TERM_COLUMNS = ("term", "feature_mean", "feature_stddev", "coefficient")
_RESULT_SCHEMA = "term string, feature_mean double, feature_stddev double, coefficient double, objective double"


def fit_logistic_baseline(
    cohort: DataFrame, features: Sequence[str], penalty: float = L2_PENALTY
) -> DataFrame:
    """Fit on standardised features, minimising mean log loss plus `penalty` times the sum of squared weights.

    Returns one row per feature and one for the unpenalised intercept, or no rows if either class is missing.
    """
    train_df = checkpoint(
        cohort.select("label", *(col(name).cast("double") for name in features))
    )
    if ClassCounts.of(train_df).minority == 0:
        return train_df.sparkSession.createDataFrame([], _RESULT_SCHEMA)

    # Detect constant features by min and max, since floating-point error can leave their stddev just above 0.
    stddev_exprs = (
        when(F.min(name) < F.max(name), stddev_pop(name)).otherwise(0.0)
        for name in features
    )
    means, stddevs = train_df.agg(
        array(*map(avg, features)), array(*stddev_exprs)
    ).first()
    standardised = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in zip(features, means, stddevs)
    ]
    # MLlib halves the L2 penalty, and would apply it on its own feature scale if `standardization` were enabled.
    estimator = LogisticRegression(
        regParam=2 * penalty, standardization=False, tol=1e-10, maxIter=1000
    )
    model = estimator.fit(
        train_df.select(
            "label", array_to_vector(array(*standardised)).alias("features")
        )
    )

    weights = model.coefficients.toArray().tolist()
    log_odds = sum(
        (value * weight for value, weight in zip(standardised, weights)),
        lit(model.intercept),
    )
    objective = log_loss(col("log_odds")) + penalty * sum(
        weight**2 for weight in weights
    )
    terms = [
        *zip(features, means, stddevs, weights),
        ("intercept", None, None, model.intercept),
    ]
    term_rows = explode_records(dict(zip(_TERM_COLUMNS, term)) for term in terms)
    return (
        train_df.withColumn("log_odds", log_odds)
        .agg(objective.alias("objective"))
        .select(term_rows, "objective")
    )
