import re

from natalink.plans.attrition import trace_births
from natalink.sources import layouts as files
from natalink.sources.tables import SurveyTables


def test_counts_matches_without_scanning_answer_columns(spark, tiny, setting, capsys):
    setting("spark.sql.maxMetadataStringLength", "1000")
    trace_births(SurveyTables(spark, tiny)).explain()
    schemas = re.findall(r"ReadSchema: struct<(.*)>", capsys.readouterr().out)
    raw_schemas = (schema for schema in schemas if "birth_row" not in schema)
    scanned_cols = set(re.findall(r"(\w+):", ",".join(raw_schemas)))
    joined_layouts = files.RECH0, files.RE223132, files.REC94, files.REC42
    answer_cols = {
        layout.field(name).raw for layout in joined_layouts for name in layout.answers
    }
    assert "caseid" in scanned_cols and not scanned_cols & answer_cols
