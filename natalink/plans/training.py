"""Build a numeric, labelled dataset with a train/test split from the master table."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from natalink.functions.outcome import is_low_weight
from natalink.names import (
    BIRTH_IDENTITY,
    BIRTH_ROW,
    FEATURES,
    IDS,
    LABEL,
    ROW_ID,
    SEX,
    WEIGHT,
    YEAR,
)
from natalink.operators.columns import columns_except, match_column_names, text_columns
from natalink.operators.dedupe import (
    COPIES,
    dedupe_stored,
    log_dedup_counts,
    observe_dedup_counts,
)
from natalink.operators.packing import pack, packed_columns, value_column, value_names
from natalink.operators.preparation import Preparation
from natalink.operators.sampling import (
    FOLDS,
    SEED,
    TEST_SHARE,
    stratified_folds,
    stratified_split,
)
from natalink.runtime.scratch import materialize, release_materialized

log = logging.getLogger(__name__)

# Name patterns for columns only known after the birth, which would cause target leakage.
POST_BIRTH_PATTERNS = (
    "^bebe_",
    "^complicacion_",
    "^tuvo_",
    "_bebe$",
    "_nino$",
    "_ayer$",
    "_dias$",
    "^hogar_beneficiario_beca18$",
    "^lugar_parto$",
    "^mujer_actualmente_embarazada$",
    "^parto_fue_cesarea$",
    "^tomo_suplemento_hierro$",
    "^vacuna_sarampion$",
)

# Non-feature columns to retain: the label's source, and the household and capital locations.
CONTEXT_COLUMNS = ("ubigeo", "latitud", "longitud", WEIGHT, "latitude", "longitude")
# Unique key for prepared rows; a single birth may have several rows.
ROW_KEY = (YEAR, *CONTEXT_COLUMNS, LABEL, FEATURES)
PREPARED_COLUMNS = (*BIRTH_IDENTITY, *CONTEXT_COLUMNS, LABEL, "split", FEATURES)


@dataclass(frozen=True)
class PreparedDataset:
    """Prepared rows, with the fitted imputation and encoding that produced them."""

    table: DataFrame
    preparation: Preparation

    @property
    def features(self) -> list[str]:
        return packed_columns(self.table)[FEATURES]

    @property
    def train(self) -> DataFrame:
        return self.table.filter(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.table.filter(F.col("split") == "test")

    def without(self, names: Iterable[str]) -> PreparedDataset:
        """Return the dataset without the named features, ignoring unknown names.

        Dropping features can make rows identical, so ``row_id`` is assigned first.
        """
        if not (excluded := set(names) & set(self.features)):
            return self
        df = with_row_id(self.table)
        pruned_df = pack(df, columns_except(df, [FEATURES]), FEATURES, drop=excluded)
        return PreparedDataset(materialize(pruned_df, "prepared"), self.preparation)


def feature_names(
    master: DataFrame, patterns: Sequence[str] = POST_BIRTH_PATTERNS
) -> list[str]:
    """List columns in code-point order, except ID, year, weight, location and post-birth ones."""
    names = value_names(master)
    return sorted(
        set(names)
        - {*BIRTH_IDENTITY, *CONTEXT_COLUMNS, *match_column_names(names, patterns)}
    )


def fit_preparation(master: DataFrame, features: Sequence[str]) -> Preparation:
    columns = list(dict.fromkeys([*features, *CONTEXT_COLUMNS]))
    return Preparation.fit(master, columns, position=BIRTH_ROW, latest_first=YEAR)


def with_label(births: DataFrame) -> DataFrame:
    return births.withColumn(LABEL, is_low_weight(sex=value_column(births, SEX)))


def encode_births(
    master: DataFrame,
    preparation: Preparation,
    features: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Impute and encode master rows, then pack their features.

    If the label column is missing, it is derived from the imputed weight and sex.
    """
    encoded_df = preparation.transform(master)
    if LABEL not in encoded_df.columns:
        encoded_df = with_label(encoded_df)
    passthrough = [*BIRTH_IDENTITY, *CONTEXT_COLUMNS, LABEL, *carry]
    return pack(
        encoded_df,
        passthrough,
        FEATURES,
        drop=set(value_names(encoded_df)) - set(features),
    )


def prepare_unsplit(
    master: DataFrame, patterns: Sequence[str] = POST_BIRTH_PATTERNS
) -> PreparedDataset:
    """Fit preprocessing on all rows, then encode and deduplicate them, keeping first occurrences.

    ``master`` is read five times, so it should be stored or materialized.
    """
    features = feature_names(master, patterns)
    preparation = fit_preparation(master, [*features, SEX])
    encode = partial(encode_births, preparation=preparation, features=features)
    # Year and the imputed location and weight rule out most births as duplicates before encoding.
    fill_values = preparation.only(
        [name for name in CONTEXT_COLUMNS if name in master.columns]
    ).number_fills
    blocking_keys = [
        YEAR,
        *(F.coalesce(name, F.lit(value)) for name, value in fill_values.items()),
    ]
    deduped_df = dedupe_stored(
        master, [BIRTH_ROW, *IDS], [BIRTH_ROW], blocking_keys, encode
    )
    observation = Observation()
    prepared_df = materialize(observe_dedup_counts(deduped_df, observation), "encoded")
    log_dedup_counts(log, "prepared births", observation)
    return PreparedDataset(prepared_df, preparation)


def prepare_training(
    master: DataFrame,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    patterns: Sequence[str] = POST_BIRTH_PATTERNS,
) -> PreparedDataset:
    """Run :func:`prepare_unsplit` and add a train/test ``split`` stratified by year and label."""
    unsplit = prepare_unsplit(master, patterns)
    split_df = stratified_split(unsplit.table, [YEAR, LABEL], ROW_KEY, test_share, seed)
    split_df = materialize(split_df.select(*PREPARED_COLUMNS), "prepared")
    release_materialized(unsplit.table)
    return PreparedDataset(split_df, unsplit.preparation)


def prepare_fitted_on_train(
    master: DataFrame,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    patterns: Sequence[str] = POST_BIRTH_PATTERNS,
) -> PreparedDataset:
    """Prepare data more strictly than :func:`prepare_training`, for metrics that will be published.

    Births with no weight are dropped instead of labelled from an imputed weight. Imputation and
    encoding are fitted on the training split only, to avoid leakage from test rows.
    """
    features = feature_names(master, patterns)
    labelled_df = with_label(master).filter(F.col(LABEL).isNotNull())
    passthrough = [
        *BIRTH_IDENTITY,
        *CONTEXT_COLUMNS,
        LABEL,
        *text_columns(master, features),
    ]
    pack_numeric = partial(
        pack,
        keep=passthrough,
        into="numbers",
        drop=set(value_names(master)) - set(features),
    )
    blocking_keys = [
        name for name in (YEAR, *CONTEXT_COLUMNS) if name in master.columns
    ]
    deduped_df = dedupe_stored(
        labelled_df, [BIRTH_ROW, *IDS], [BIRTH_ROW], blocking_keys, pack_numeric
    ).drop(COPIES)
    keys = columns_except(deduped_df, [BIRTH_ROW, *IDS])
    deduped_df = materialize(deduped_df, "weighed")
    stratified_df = stratified_split(deduped_df, [YEAR, LABEL], keys, test_share, seed)
    split_df = materialize(stratified_df, "split")
    release_materialized(deduped_df)
    preparation = fit_preparation(split_df.filter("split = 'train'"), features)
    prepared_df = encode_births(
        split_df, preparation, features, carry=["split"]
    ).select(*PREPARED_COLUMNS)
    return PreparedDataset(materialize(prepared_df, "prepared"), preparation)


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a content hash as ``row_id`` to prepared rows, unless the column already exists."""
    return df if ROW_ID in df.columns else df.withColumn(ROW_ID, F.xxhash64(*ROW_KEY))


def assign_folds(df: DataFrame, n_folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Assign each prepared row a cross-validation ``fold``, stratified by label."""
    keys = (*ROW_KEY, ROW_ID) if ROW_ID in df.columns else ROW_KEY
    folds_df = with_row_id(stratified_folds(df, LABEL, keys, n_folds, seed))
    return materialize(
        folds_df.select(BIRTH_ROW, ROW_ID, "fold", LABEL, FEATURES), "folds"
    )
