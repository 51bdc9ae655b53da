import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from natalink.llm import exact_dedup, queries
from natalink.llm.__main__ import main
from natalink.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from natalink.llm.frames import stored
from tests.llm.corpora import (
    make_documents_df,
    has_shuffle_after_last_join,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same_rows, data_dir


def brute_force_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    for doc_ids in groups.values():
        doc_ids.sort(key=lambda doc_id: (doc_id is None, doc_id or 0))
        yield from (
            (doc_id, doc_ids[0], len(doc_ids), i == 0)
            for i, doc_id in enumerate(doc_ids)
        )


@pytest.mark.parametrize(
    "digest", [sha256, lambda text: F.length(text) % 2], ids=["sha", "weak"]
)
def test_hash_collisions_do_not_merge_distinct_content(spark, digest):
    long_text = "word " * 200_000
    texts = [
        None,
        "",
        " ",
        "\r\n",
        "a b",
        "a\t\v\f b",
        " a b",
        "A b",
        "a\N{NO-BREAK SPACE}b",
    ]
    texts += [long_text + "x", long_text + "y", long_text + " x"]
    texts += ["hot"] * 300 + [f"text {n % 40}" for n in range(100)]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts), (None, "hot"), (None, "no id"), (None, "no id")]
    rows += [(-1, "twice"), (-1, "twice"), (-1, "hot")]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "id ids content digest salt kept keep_id"
    )
    assert_same_rows(
        find_exact_duplicates(docs, digest=digest).drop("digest"),
        brute_force_exact_dedup(rows),
    )


def test_hot_key_is_preaggregated_before_shuffle_and_salted(spark, monkeypatch):
    tables = []

    def capture_table(df, purpose):
        tables.append(stored(df, purpose))
        return tables[-1]

    monkeypatch.setattr(exact_dedup, "stored", capture_table)
    find_exact_duplicates(
        make_documents_df(spark, [(n, "hot") for n in range(1500)] + [(-1, "alone")])
    )
    hot_rows = tables[0].filter("first_id >= 0").collect()
    assert len(hot_rows) < 40 and len({row.salt for row in hot_rows}) == 4
    assert_same_rows(tables[0].select("content").dropna(), [("hot",)] * 4)


def test_retained_rows_are_unchanged(spark):
    unique_rows = [(1, "a  b"), (3, None), (None, "no id")]
    docs = make_documents_df(spark, [*unique_rows, *unique_rows, (2, "a\nb"), (4, "")])
    actual = drop_exact_duplicates(with_conflicting_columns(docs, "identity"))
    assert not has_shuffle_after_last_join(actual)
    assert_same_rows(actual, [(*row, "my identity") for row in unique_rows])


def test_handles_empty_input(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).collect() == []


def test_cli_output_matches_reference_sql(spark, tmp_path):
    input_dir = data_dir("sf0.01")
    output_dir = str(tmp_path / "copies")
    main(["exact_copies", "--tables", input_dir, "--output", output_dir])
    assert_matches_sql(
        spark.read.parquet(output_dir), queries.EXACT_COPIES_SQL, input_dir
    )
