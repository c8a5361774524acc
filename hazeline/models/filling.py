"""Impute missing PM2.5 concentrations and AQI levels from the other measurements.

Every fifth day of the month is held out of training and also predicted, so accuracy can be
evaluated directly from the output.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.values import valid_amount, valid_aqi
from hazeline.models.moments import from_log_amount, literal_vector
from hazeline.schema import AQI_LABELS, KEY, POLLUTANTS

HOLDOUT_EVERY_DAYS = 5

# Shrinks each regression towards the global mean. Only significant with few training rows.
RIDGE = 0.1

_TARGET = "pm25_ugm3"
_PREDICTORS = [name for name in POLLUTANTS if name != _TARGET]
_TERMS = ["1", *_PREDICTORS, _TARGET]


def _split_train_predict(df: DataFrame, label_col: str) -> tuple[DataFrame, DataFrame]:
    """Split into training rows and rows to predict, tagging the latter with ``row_kind``."""
    is_holdout = F.dayofmonth("ts_local") % HOLDOUT_EVERY_DAYS == 0
    row_kind = F.when(F.isnull(label_col), "missing").when(is_holdout, "holdout")
    tagged = df.withColumn("row_kind", row_kind)
    return tagged.filter("row_kind IS NULL"), tagged.filter("row_kind IS NOT NULL")


def impute_pm25(readings: DataFrame) -> DataFrame:
    """Impute PM2.5 by regression on the other pollutants available in each reading.

    Each of the 128 missingness patterns has its own regression on log concentrations, fitted to
    all rows that have at least that pattern's predictors. A single narrow aggregation computes
    the sufficient statistics for all of them.
    """
    log_readings = readings.select(
        *KEY,
        valid_amount(_TARGET).alias("actual_pm25"),
        *[F.log1p(valid_amount(name)).alias(name) for name in POLLUTANTS],
    )
    training, to_predict = _split_train_predict(log_readings, "actual_pm25")
    imputed = from_log_amount(_linear_prediction(_fit_regressions(training)))
    return to_predict.select(
        *KEY, "row_kind", "actual_pm25", imputed.alias("imputed_pm25")
    )


def _predictor_bitmask() -> Column:
    """Encode a row's non-null predictors as a bitmask."""
    return F.expr(
        " + ".join(f"IF({p} IS NULL, 0, {1 << i})" for i, p in enumerate(_PREDICTORS))
    )


def _compute_gram_matrices(training: DataFrame) -> np.ndarray:
    """Compute the Gram matrix of the regression terms for each missingness pattern."""
    products = [
        f"coalesce(sum({a} * {b}), 0)"
        for a, b in combinations_with_replacement(_TERMS, 2)
    ]
    grams = np.zeros((2 ** len(_PREDICTORS), len(_TERMS), len(_TERMS)))
    rows, columns = np.triu_indices(len(_TERMS))
    for pattern, *sums in (
        training.groupBy(_predictor_bitmask()).agg(*map(F.expr, products)).collect()
    ):
        grams[pattern, rows, columns] = grams[pattern, columns, rows] = sums
    return grams


def _fit_regressions(training: DataFrame) -> np.ndarray:
    """Fit a ridge regression per missingness pattern and return the intercepts and weights."""
    grams = _compute_gram_matrices(training)
    patterns = np.arange(len(grams))
    target_mean = grams[:, 0, -1].sum() / max(grams[:, 0, 0].sum(), 1)
    weights = np.zeros((len(grams), len(_TERMS) - 1))
    for pattern in patterns:
        present = [i for i in range(len(_PREDICTORS)) if pattern >> i & 1]
        term_idx = [0, *[i + 1 for i in present]]
        equations = grams[patterns & pattern == pattern].sum(axis=0)[term_idx]
        prior = np.array([target_mean, *np.zeros(len(present))])
        weights[pattern, term_idx] = np.linalg.solve(
            equations[:, term_idx] + RIDGE * np.eye(len(term_idx)),
            equations[:, -1] + RIDGE * prior,
        )
    return weights


def _linear_prediction(weights: np.ndarray) -> Column:
    """Build a linear prediction using the coefficients for each row's missingness pattern."""
    features = [F.expr(f"coalesce({term}, 0)") for term in _TERMS[:-1]]
    coefficients = [
        literal_vector(column)[_predictor_bitmask()] for column in weights.T
    ]
    return sum(
        value * weight for value, weight in zip(features, coefficients, strict=True)
    )


def predict_missing_aqi(readings: DataFrame) -> DataFrame:
    """Predict the provider's AQI with a decision tree, which suits its threshold-based scale."""
    features = [F.coalesce(valid_amount(name), F.lit(-1.0)) for name in POLLUTANTS]
    examples = readings.select(
        *KEY,
        valid_aqi().alias("actual_aqi"),
        array_to_vector(F.array(*features)).alias("features"),
    )
    training, to_predict = _split_train_predict(examples, "actual_aqi")
    if training.isEmpty():
        predictions = to_predict.withColumn("prediction", F.lit(min(AQI_LABELS)))
    else:
        tree = DecisionTreeClassifier(
            labelCol="actual_aqi",
            maxDepth=7,
            maxBins=128,
            minInstancesPerNode=5,
            seed=0,
        )
        model = tree.fit(training).setProbabilityCol("").setRawPredictionCol("")
        predictions = model.transform(to_predict)
    predicted_aqi = F.col("prediction").cast("int").alias("predicted_aqi")
    return predictions.select(*KEY, "row_kind", "actual_aqi", predicted_aqi)
