import re

from natalink.plans import incremental
from natalink.runtime.scratch import materialize
from natalink.sources.sinks import YearlyTable
from natalink.sources.tables import SurveyTables
from tests.support import assert_same_rows


def test_add_survey_year_uses_one_sort_merge_semi_join_on_digest(
    spark, odd, odd_master, tmp_path, setting, monkeypatch, capsys
):
    def explain_and_materialize(df, purpose):
        df.explain()
        materialized_df = materialize(df, purpose)
        setting("spark.sql.autoBroadcastJoinThreshold", "-1")
        return materialized_df

    table = YearlyTable(spark, tmp_path)
    table.replace_years(odd_master.filter("anio = '2023'"), ["2023"])
    monkeypatch.setattr(incremental, "materialize", explain_and_materialize)
    incremental.add_survey_year(table, SurveyTables(spark, odd), "2024")
    assert (
        len(re.findall(r"SortMergeJoin \[digest#.*LeftSemi", capsys.readouterr().out))
        == 1
    )
    assert_same_rows(table.read(), odd_master.filter("anio IN ('2023', '2024')"))
