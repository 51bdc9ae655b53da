"""Class balance, splits, folds and resampling of the labelled births."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalink.names import FEATURES, LABEL, ROW, ROW_ID, YEAR
from natalink.operators import resampling, sampling
from natalink.operators.neighbours import nearest_neighbours
from natalink.plans.births import (
    CARE_MEASURES,
    MOTHER_MEASURES,
    birth_examples,
    labelled_births,
)
from natalink.runtime.scratch import checkpoint
from natalink.sources.tables import SurveyTables

# An approximate neighbour is at most twice as far away as the exact one.
NEIGHBOUR_SLACK = 1.0


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count low- and normal-weight births and derive the class weights."""
    return sampling.class_balance(labelled_births(SurveyTables(spark, data_dir)), LABEL)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an exact 70/30 train/test split, stratified by year and label."""
    return sampling.stratified_split(
        _load_labels(spark, data_dir), [YEAR, LABEL], [ROW]
    )


def split_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year and label distributions of the train and test splits."""
    return sampling.value_shares(
        stratified_split(spark, data_dir), "split", [YEAR, LABEL]
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign births to five shuffled folds, stratified by label."""
    return sampling.stratified_folds(_load_labels(spark, data_dir), LABEL, [ROW])


def balanced_undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag all minority-class births and an equal-sized majority-class sample as kept."""
    return sampling.balanced_undersample(_load_labels(spark, data_dir), LABEL, [ROW])


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest same-class neighbours of each low-weight birth."""
    return _low_weight_neighbours(_load_examples(spark, data_dir), slack=0.0)


def approx_minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`minority_neighbours`, but use an approximate search that scans fewer cells."""
    return _low_weight_neighbours(_load_examples(spark, data_dir), NEIGHBOUR_SLACK)


def synthetic_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic low-weight births to reach a 1:5 minority-to-majority ratio."""
    indexed_features = enumerate([*CARE_MEASURES, *MOTHER_MEASURES])
    feature_exprs = (
        f"{FEATURES}[{index}] AS {name}" for index, name in indexed_features
    )
    return resampling.synthetic_examples(_load_examples(spark, data_dir)).selectExpr(
        "base_id AS base_row",
        "neighbour_id AS neighbour_row",
        "step",
        *feature_exprs,
        LABEL,
    )


def remove_tomek_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each birth's nearest neighbour and flag mutual opposite-class pairs as removed."""
    return resampling.tomek_links(_load_examples(spark, data_dir)).selectExpr(
        f"{ROW_ID} AS {ROW}", LABEL, "nearest_id AS nearest_row", "distance", "removed"
    )


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(
        labelled_births(SurveyTables(spark, data_dir)).select(ROW, YEAR, LABEL)
    )


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(birth_examples(SurveyTables(spark, data_dir)))


def _low_weight_neighbours(examples_df: DataFrame, slack: float) -> DataFrame:
    neighbours_df = nearest_neighbours(
        examples_df.filter(F.col(LABEL) == 1), resampling.NEIGHBOURS, slack
    )
    return neighbours_df.selectExpr(
        f"{ROW_ID} AS {ROW}", "position", "neighbour_id AS neighbour_row", "distance"
    )
