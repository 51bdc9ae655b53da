from collections import Counter
from statistics import median

import numpy as np
import pytest

from natalink.operators.packing import unpack
from natalink.operators.preparation import Preparation
from natalink.operators.profile import approximate_profile, scale_unit_variance
from natalink.plans import training
from tests.support import assert_same_rows, frame

YES_NO = {"si": 1, "sí": 1, "1": 1, "no": 0, "0": 0}


def make_columns_df(spark, kind, **columns):
    num_rows = max(map(len, columns.values()))
    padded = [values + [None] * (num_rows - len(values)) for values in columns.values()]
    schema = ", ".join(["row_no long", *(f"{name} {kind}" for name in columns)])
    return frame(spark, zip(range(num_rows), *padded), schema)


def reference_fill_value(values, is_text):
    counts = Counter(value for value in values if value is not None)
    if not counts:
        return "0" if is_text else 0
    if is_text or len(counts) <= 9:
        return min(counts, key=lambda value: (-counts[value], value))
    return median(counts.elements())


def reference_prepare_features(master_df, features):
    rows = unpack(master_df).toArrow().to_pylist()
    string_columns = {name for name, dtype in master_df.dtypes if dtype == "string"}
    for name in (*features, *training.CONTEXT_COLUMNS, "sexo_bebe"):
        fill_value = reference_fill_value(
            [row[name] for row in rows], name in string_columns
        )
        for row in rows:
            row[name] = fill_value if row[name] is None else row[name]
        if name in string_columns:
            rows.sort(key=lambda row: (row["birth_row"], row[name].lower()))
            rows.sort(key=lambda row: row["anio"], reverse=True)
            categories = list(dict.fromkeys(row[name].lower() for row in rows))
            vocabulary = categories if len(categories) == 2 else sorted(categories)
            encode = YES_NO.get if set(categories) <= set(YES_NO) else vocabulary.index
            for row in rows:
                row[name] = encode(row[name].lower())
    first_row_by_key = {}
    for row in sorted(rows, key=lambda row: row["birth_row"]):
        is_low_weight = row["peso_bebe_nacimiento_gr"] < (
            2500 if row["sexo_bebe"] == 1 else 2400
        )
        context = (row[name] for name in training.CONTEXT_COLUMNS)
        key = (
            row["anio"],
            *context,
            int(is_low_weight),
            tuple(float(row[name]) for name in features),
        )
        first_row_by_key.setdefault(key, row["birth_row"])
    return [(birth_row, *key) for key, birth_row in first_row_by_key.items()]


def test_imputes_mode_for_low_cardinality_and_median_otherwise(spark):
    columns = dict(
        tie=[3, 3, 1, 1], nine=[*range(1, 10)], ten=[*range(1, 11), None], empty=[None]
    )
    preparation = Preparation.fit(
        make_columns_df(spark, "long", **columns), list(columns)
    )
    assert preparation.number_fills == {"tie": 1, "nine": 1, "ten": 5.5, "empty": 0}


def test_saved_preparation_encodes_strings_with_first_matching_rule(spark, tmp_path):
    columns = dict(
        yes=["Sí", "NO", "1", None],
        two=["urbano", "Rural", "rural", "Rural"],
        many=["2", "10", "b", "b"],
        empty=[None],
    )
    df = make_columns_df(spark, "string", **columns)
    Preparation.fit(df, list(columns)).save(str(tmp_path / "rules"))
    loaded = Preparation.load(spark, str(tmp_path / "rules"))
    expected = [(0, 1, 0, 1, 0), (1, 0, 1, 0, 0), (2, 1, 1, 2, 0), (3, 1, 1, 2, 0)]
    assert_same_rows(loaded.transform(df), expected)

    new_df = make_columns_df(
        spark, "string", yes=["si"], two=["URBANO"], many=["new"], empty=[None]
    )
    assert_same_rows(
        loaded.transform(new_df, unseen_count="unseen"), [(0, 1, 0, 2, 0, 2)]
    )
    with pytest.raises(ValueError, match="lacks column many"):
        loaded.transform(new_df.drop("many"))


def test_scaling_preserves_constants_zeros_and_nulls(spark):
    df = make_columns_df(
        spark, "double", varying=[0.0, -4.0, None], same=[0.1] * 3, empty=[None]
    )
    expected = [(0, 0.0, 0.1, None), (1, -2.0, 0.1, None), (2, None, 0.1, None)]
    assert_same_rows(scale_unit_variance(df, ["varying", "same", "empty"]), expected)


def test_approximate_profile_stays_within_error_bounds(spark):
    rng = np.random.default_rng(0)
    columns = {
        "wide": rng.lognormal(size=30_000),
        "codes": rng.choice([1.0, 2, 8], 500),
    }
    rows = [(name, x) for name, values in columns.items() for x in values] + [
        ("empty", None)
    ]
    profile_df = approximate_profile(
        frame(spark, rows, "name string, value double"), ["name"]
    )
    stats_by_name = {row.name: row for row in profile_df.collect()}
    assert stats_by_name["empty"][1:] == (1, 1, 0, None, None, None)
    for name, values in columns.items():
        assert stats_by_name[name].approx_distinct == pytest.approx(
            len(set(values)), rel=0.05
        )
        for quantile, estimate in zip((0.25, 0.5, 0.75), stats_by_name[name][-3:]):
            assert estimate in values
            assert (
                (values < estimate).mean() - 0.01
                <= quantile
                <= (values <= estimate).mean() + 0.01
            )


def test_training_table_matches_reference_implementation(odd_master, caplog):
    with caplog.at_level("INFO", "natalink"):
        prepared = training.prepare_training(odd_master)
    expected = reference_prepare_features(odd_master, prepared.features)
    assert_same_rows(prepared.table.select("birth_row", *training.ROW_KEY), expected)
    assert prepared.test.count() == -(-3 * len(expected) // 10)
    assert f"{odd_master.count()} rows before and {len(expected)} after" in caplog.text


def test_features_exclude_post_birth_leakage_columns(odd_master):
    features = training.feature_names(odd_master)
    assert (
        len(features) == 74
        and len(training.feature_names(odd_master, patterns=[])) == 96
    )
    assert not {
        "sexo_bebe",
        "lugar_parto",
        "edad_nino",
        "peso_bebe_nacimiento_gr",
    } & set(features)


def test_strict_preparation_fits_only_on_train_rows_with_birth_weight(odd_master):
    master_df = odd_master.dropDuplicates(["birth_row"]).checkpoint()
    prepared = training.prepare_fitted_on_train(master_df)
    splits_df = prepared.table.select("birth_row", "split")
    source_rows = unpack(master_df).join(splits_df, "birth_row").collect()
    assert all(row.peso_bebe_nacimiento_gr is not None for row in source_rows)
    train_rows = [row for row in source_rows if row.split == "train"]
    for name, fill_value in prepared.preparation.number_fills.items():
        assert fill_value == pytest.approx(
            reference_fill_value([row[name] for row in train_rows], is_text=False)
        )
    assert len(prepared.features) == 74
