"""Model evaluation: test set predictions and metrics, feature importances and coefficients."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalink.models.fitted import LinearModel
from natalink.models.validation import MODEL
from natalink.names import BIRTH_IDENTITY, BIRTH_ROW, FEATURES, LABEL
from natalink.operators.bounded import create_local_dataframe
from natalink.operators.columns import columns_except
from natalink.operators.metrics import COUNTS, METRICS, SCORE, binary_metrics
from natalink.operators.packing import pack_values
from natalink.plans.linkage import OTHER_VALUES
from natalink.plans.master import LEADING_COLUMNS
from natalink.plans.scoring import RiskModel
from natalink.plans.training import CONTEXT_COLUMNS, PreparedDataset, encode_births
from natalink.runtime.scratch import checkpoint

TOP_FEATURES = 5


def evaluation_table(
    master: DataFrame, prepared: PreparedDataset, best_model: RiskModel
) -> DataFrame:
    """Return each test row's label (``real``), score and values before imputation and encoding.

    IDs repeat across years and a birth may have several rows, so the join key includes a hash of
    the encoded row. Only the master rows of test births are encoded.
    """
    output_columns = {*BIRTH_IDENTITY, *CONTEXT_COLUMNS, *prepared.features}
    leading = [name for name in LEADING_COLUMNS if name in output_columns]
    raw_values = F.struct(
        *leading,
        pack_values(master, sorted(output_columns - set(leading)), OTHER_VALUES),
    )
    digest = F.xxhash64(*CONTEXT_COLUMNS, FEATURES).alias("digest")
    test = prepared.test
    join_keys = [BIRTH_ROW, "digest"]

    candidates = master.withColumn("readable", raw_values).join(
        test, BIRTH_ROW, "left_semi"
    )
    encoded = encode_births(
        candidates, prepared.preparation, prepared.features, carry=["readable"]
    )
    raw_by_key = encoded.groupBy(BIRTH_ROW, digest).agg(
        F.min("readable").alias("readable")
    )
    predictions = test.select(
        BIRTH_ROW, digest, F.col(LABEL).alias("real"), best_model.probability(test)
    )
    scored = raw_by_key.join(predictions, join_keys).select("readable.*", "real", SCORE)
    first_columns = [*BIRTH_IDENTITY, "real", SCORE]
    return scored.select(*first_columns, *columns_except(scored, first_columns))


def held_out_metrics(prepared: PreparedDataset, best_model: RiskModel) -> DataFrame:
    """Return one row of test set metrics at the threshold chosen during validation."""
    test = prepared.test
    predictions = test.select(
        F.lit(best_model.name).alias(MODEL), LABEL, best_model.probability(test)
    )
    return binary_metrics(
        checkpoint(predictions), [MODEL], best_model.threshold, LABEL
    ).select(
        MODEL,
        "threshold",
        F.expr(" + ".join(COUNTS)).alias("n_test"),
        *COUNTS,
        *METRICS,
    )


def feature_importance(
    spark: SparkSession, best_model: RiskModel, top_n: int = TOP_FEATURES
) -> DataFrame:
    """Rank all features by descending importance (share of tree gain or coefficient magnitude)."""
    importances = dict(
        zip(best_model.features, best_model.model.importances().tolist(), strict=True)
    )
    ranked = sorted(importances, key=lambda feature: (-importances[feature], feature))
    rows = [
        (feature, best_model.name, importances[feature], position, position <= top_n)
        for position, feature in enumerate(ranked, 1)
    ]
    schema = f"feature string, {MODEL} string, importance double, position int, is_top boolean"
    return create_local_dataframe(spark, rows, schema)


def top_features(importance: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Return the top :func:`feature_importance` rows with a display ``label``, null if unmapped."""
    label_lookup = create_local_dataframe(
        importance.sparkSession, labels.items(), "feature string, label string"
    )
    top = importance.filter("is_top").drop("is_top")
    return top.join(label_lookup, "feature", "left").orderBy("position")


def coefficient_table(
    spark: SparkSession, model: LinearModel, features: list[str]
) -> DataFrame:
    """Return each feature's scale and coefficient, plus the intercept.

    The coefficients and objective are null if the training data had only one class.
    """
    terms = [
        *zip(features, model.scale.tolist(), model.coefficients.tolist(), strict=True),
        ("intercept", 1.0, model.intercept),
    ]
    is_fitted = not math.isnan(model.objective)
    rows = [
        (
            (name, scale, coefficient, model.objective)
            if is_fitted
            else (name, scale, None, None)
        )
        for name, scale, coefficient in terms
    ]
    schema = "feature string, scale double, coefficient double, objective double"
    return create_local_dataframe(spark, rows, schema)
