import math
import random
import re
from collections import Counter, defaultdict

import pytest

from natalink.llm.line_dedup import drop_recurring_lines, find_recurring_templates
from tests.llm.corpora import (
    make_documents_df,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows


def brute_force_line_dedup(rows):
    def parse_fields(line):
        masked = [
            None if re.search(r"\d|@|://", token) else token for token in line.split()
        ]
        return [
            (len(masked), *masked[:2], pos, token) for pos, token in enumerate(masked)
        ]

    def extract_template(line):
        fields = parse_fields(line)
        support = sorted((counts[f] for f in fields), reverse=True)[
            math.ceil(7 * len(fields) / 10) - 1
        ]
        template = [
            f[-1] if f[-1] and counts[f] >= 5 and 2 * counts[f] > support else None
            for f in fields
        ]
        is_data = 2 * sum(map(bool, template)) < len(template)
        return tuple(line.split() if is_data else template) if support >= 5 else None

    all_lines = [(text, line) for _, text in rows for line in text.split("\n")]
    counts = Counter(f for _, line in all_lines for f in parse_fields(line))
    texts_by_template = defaultdict(set)
    for text, line in all_lines:
        texts_by_template[extract_template(line)].add(text)
    for doc_id, text in rows:
        doc_lines = text.split("\n")
        retained = [
            line
            for line in doc_lines
            if not extract_template(line)
            or len(texts_by_template[extract_template(line)]) < 5
        ]
        yield doc_id, "\n".join(retained), len(doc_lines) - len(retained)


def make_forum_page(page_id):
    name, topic = words(f"fields {page_id}", 2)
    return "\n".join(
        [
            f"Posted by {name} in the {topic} section of this forum",
            random_text(page_id, 30),
            f"{page_id} {page_id * 7} {page_id * 13}",
            "",
            f"{page_id + 3} people like this page",
            "  All rights reserved.\r" if page_id % 2 else "All  rights reserved.",
        ]
    )


def test_replaces_variable_fields_with_wildcards(spark):
    docs = make_documents_df(spark, [(n, make_forum_page(n)) for n in range(120)])
    assert_same_rows(
        find_recurring_templates(docs),
        [
            ("Posted by <*> in the <*> section of this forum", 120, 120),
            ("<*> people like this page", 120, 120),
            ("All rights reserved.", 120, 120),
        ],
    )


@pytest.mark.parametrize("batch_rows", [20, 10_000])
def test_token_counts_are_exact_across_batch_boundaries(spark, setting, batch_rows):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    rng = random.Random(0)
    tokens = ["a"] * 40 + ["b"] * 12 + ["7", "42", "x@y"] + words(0, 15)

    def make_line():
        return " ".join(rng.choices(tokens, k=rng.randint(1, 8)))

    rows = [(n, "\n".join(make_line() for _ in range(5))) for n in range(150)]
    expected = list(brute_force_line_dedup(rows))
    assert 200 < sum(row[2] for row in expected) < 600
    assert_same_rows(drop_recurring_lines(make_documents_df(spark, rows)), expected)


def test_handles_edge_case_rows(spark):
    long_line = random_text("long", 20_000)
    many_lines = "\n".join(["Menu"] * 300)
    cases = [
        (n, f"own{'x' * n}\n{long_line}\nMenu", f"own{'x' * n}", 2) for n in range(5)
    ]
    cases += [
        (n, "a text\nwith copies", "a text\nwith copies", 0) for n in range(10, 30)
    ]
    cases += [
        (n, f"in four only\n{'y' * n}", f"in four only\n{'y' * n}", 0)
        for n in range(30, 34)
    ]
    cases += [
        (5, None, None, 0),
        (6, "", "", 0),
        (7, "\n \n", "\n \n", 0),
        (8, many_lines, "", 300),
        (None, "Menu\nno id", "no id", 1),
        (None, "Menu\nno id", "no id", 1),
        (0, "same id\nother text", "same id\nother text", 0),
    ]
    docs = make_documents_df(spark, [case[:2] for case in cases])
    actual = drop_recurring_lines(
        with_conflicting_columns(docs, "ref cut lines removed_lines")
    )
    expected = [
        (doc_id, text, "my ref", "my cut", "my lines", n)
        for doc_id, _, text, n in cases
    ]
    assert_same_rows(actual, expected)


def test_keep_first_retains_line_in_first_document(spark):
    docs = make_documents_df(
        spark, [(n, f"Quoted everywhere\n{random_text(n, 5)}") for n in range(3, 9)]
    )
    actual = drop_recurring_lines(docs, keep_first=True).drop("text")
    assert_same_rows(actual, [(n, int(n > 3)) for n in range(3, 9)])


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no lines"])
def test_handles_empty_input_and_null_text(spark, rows):
    assert_same_rows(
        drop_recurring_lines(make_documents_df(spark, rows)),
        [(*row, 0) for row in rows],
    )
