"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

import random
import re

import pytest

from natalink.llm import decontamination, queries
from natalink.llm.decontamination import (
    benchmark_matches,
    drop_contaminated,
    flag_contaminated,
)
from natalink.llm.frames import stored
from tests.llm.corpora import (
    make_documents_df,
    executed_plan,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, data_dir, frame, rows_of

QUESTION_TEMPLATE = (
    "{} walks {} {} each morning and {} runs {} {} more than that. "
    "If {} stops after {} {} today, how far ahead is {} when {} looks back?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    *"Ana 3 miles Ben 1,200.5 feet Ana 3 miles Ben he".split()
)


def make_benchmark_df(spark, rows):
    return frame(spark, rows, "item_id long, text string")


def test_flags_question_variants_with_consistent_slot_values(spark):
    def make_variant(values):
        return f"{random_text(values, 20)}: {QUESTION_TEMPLATE.format(*values.split())} {random_text(0, 9)}"

    texts = [
        ORIGINAL_QUESTION.upper().replace(" ", " |\n"),
        make_variant("Zoë seven km Kim 90 meters Zoë seven km Kim she"),
        make_variant("Ben 3 miles Ana 1,200.5 feet Ben 3 mile Ana he"),
        make_variant("Zoë 7 km Kim 90 meters Lea 7 km Kim she"),
        make_variant("Zoë 7 km Kim 90 meters Zoë 8 km Kim she"),
        make_variant("Zoë 7 km Zoë 90 meters Zoë 7 km Zoë she"),
        make_variant("5 Zoë km 6 Kim meters 5 Zoë km 6 she"),
        "Ana Ben Cem Dan 1 2 3 4 5 6 7 8 miles feet " * 3,
    ]
    actual = benchmark_matches(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, [(9, ORIGINAL_QUESTION)]),
    )
    assert_same_rows(
        actual,
        [
            (0, 9, 1.0, 0, 0, True),
            (1, 9, 1.0, 6, 0, True),
            (2, 9, 1.0, 2, 0, True),
            (3, 9, 0.0, 0, 1, False),
            (4, 9, 0.0, 0, 1, False),
            (5, 9, 0.0, 0, 1, False),
        ],
    )


@pytest.mark.parametrize(
    "sieve_cells", [1 << 21, 1], ids=["fine sieve", "saturated sieve"]
)
def test_coverage_matches_brute_force_search(spark, monkeypatch, sieve_cells):
    monkeypatch.setattr(decontamination, "SIEVE_CELLS", sieve_cells)
    rng = random.Random(0)
    items = [words(f"item {size}", size, "qxzjk") for size in (4, 6, 8, 12, 13, 30, 60)]

    def sample_excerpt():
        item = rng.choice(items)
        return item[rng.choice([0, 0, 1, 9]) :][: rng.randint(5, 25)] + words(
            rng.random(), 2
        )

    texts = [sample_excerpt() + sample_excerpt() + sample_excerpt() for _ in range(60)]
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            width = min(8, len(item))
            windows = (
                range(start, start + width) for start in range(len(item) - width + 1)
            )
            matched_windows = (
                w for w in windows if " ".join(item[n] for n in w) in " ".join(text)
            )
            covered = set().union(*matched_windows)
            if covered:
                is_leak = len(covered) >= min(13, len(item))
                expected.append(
                    (doc_id, item_id, len(covered) / len(item), 0, 0, is_leak)
                )
    docs = make_documents_df(spark, enumerate(map(" ".join, texts)))
    questions = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    assert_same_rows(benchmark_matches(docs, questions), expected)


def test_handles_edge_case_rows(spark):
    items = [
        (5, ORIGINAL_QUESTION),
        (5, ORIGINAL_QUESTION),
        (4, ORIGINAL_QUESTION),
        (6, None),
        (7, ""),
        (8, "Yes"),
    ]
    items = with_conflicting_columns(
        make_benchmark_df(spark, [*items, (None, random_text(1, 20))]),
        "doc_id ref width",
    )
    leak = (True, 1, 4, 1.0, 0)
    clean = (False, 0, None, None, None)
    cases = [
        (1, None, clean),
        (2, "", clean),
        (3, "Yes", clean),
        (3, ORIGINAL_QUESTION, leak),
        (3, ORIGINAL_QUESTION, leak),
        (None, f"{random_text(0, 100_000)} {ORIGINAL_QUESTION}", leak),
        (None, "no id", clean),
        (4, random_text(1, 20), (True, 1, None, 1.0, 0)),
        (5, f"{random_text(1, 15)} {ORIGINAL_QUESTION}", (True, 2, 4, 1.0, 0)),
    ]
    conflicting_cols = "item_id ref hash words start contaminated row"
    docs = with_conflicting_columns(
        make_documents_df(spark, [case[:2] for case in cases]), conflicting_cols
    )
    assert_same_rows(
        flag_contaminated(docs, items),
        [(doc_id, *expected) for doc_id, _, expected in cases],
    )
    clean_docs = make_documents_df(
        spark, [case[:2] for case in cases if case[2] is clean]
    )
    assert_same_rows(
        drop_contaminated(docs, items),
        with_conflicting_columns(clean_docs, conflicting_cols),
    )


def test_handles_empty_inputs(spark):
    rows = [(1, ORIGINAL_QUESTION)]
    assert_same_rows(
        drop_contaminated(make_documents_df(spark, rows), make_benchmark_df(spark, [])),
        rows,
    )
    assert (
        flag_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )


def test_searches_corpus_without_python_workers(spark, monkeypatch):
    plans = []

    def capture_plan(df, purpose):
        plans.append(executed_plan(df))
        return stored(df, purpose)

    monkeypatch.setattr(decontamination, "stored", capture_plan)
    input_dir = data_dir("sf0.01")
    flagged = queries.contaminated_documents(spark, input_dir)
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop",
        executed_plan(flagged) + str(plans),
    )
    docs = rows_of(queries.read_table(spark, input_dir, "documents"))
    items = rows_of(queries.read_table(spark, input_dir, "benchmark"))
    expected = [(doc[0], any(item[1] in doc[1] for item in items)) for doc in docs]
    assert any(row[1] for row in expected)
    assert_same_rows(flagged.select("doc_id", "contaminated"), expected)
