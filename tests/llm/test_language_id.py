import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from natalink.llm import queries
from natalink.llm.frames import get_tokenizer_path
from natalink.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from natalink.llm.lattice import Lattice, PieceVocabulary
from tests.llm.corpora import (
    make_documents_df,
    executed_plan,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir, frame

ALPHABETS = {"aa": "aeilmnost", "bb": "aeiknruzü", "cc": "eiloprstv"}
LABELLED_SCHEMA = "text string, lang string"
SMALL_VOCABULARY = PieceVocabulary(
    [b"ab", b"ba", b"aba", b"babab", b"bbbbba", "é".encode()]
)
WORDS = ["a", "ababab", "bbbbbabababé", "éé", "bbbbbb"]


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary.from_rank_file(get_tokenizer_path(queries.LANGUAGE_PIECES))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (random_text(n, 40, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(9)
    ]
    edge_cases = [
        (None, "aa"),
        ("", "bb"),
        ("12 !", "no letters"),
        ("unlabelled", None),
        rows[0],
    ]
    return frame(spark, rows + edge_cases, LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def model(labelled, vocabulary):
    return fit_language_model(
        with_conflicting_columns(labelled, "word count"), vocabulary
    )


def segmentations(word: bytes):
    if not word:
        yield []
    for piece_id, piece in enumerate(SMALL_VOCABULARY.pieces):
        if word.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(word[len(piece) :]))


def random_weight_table(num_languages):
    weights = np.random.default_rng(0).random((len(SMALL_VOCABULARY), num_languages))
    return np.vstack([weights, np.zeros(num_languages)])


def test_forward_algorithm_sums_over_all_segmentations():
    table = random_weight_table(3)
    expected = [
        sum(table[s].prod(axis=0) for s in segmentations(w.encode())) for w in WORDS
    ]
    assert Lattice(SMALL_VOCABULARY, pa.array(WORDS)).log_likelihoods(
        table
    ) == pytest.approx(np.log(expected))


def test_expected_counts_are_weighted_over_all_segmentations():
    table = random_weight_table(1)[:, 0]
    counts = np.arange(1, 6)
    expected = np.zeros(len(SMALL_VOCABULARY))
    for word, count in zip(WORDS, counts):
        paths = list(segmentations(word.encode()))
        total = sum(table[path].prod() for path in paths)
        for path in paths:
            np.add.at(expected, path, count * table[path].prod() / total)
    assert Lattice(SMALL_VOCABULARY, pa.array(WORDS)).expected_counts(
        table, counts
    ) == pytest.approx(expected)


def test_scores_long_word_without_truncation_or_underflow():
    table = random_weight_table(1) / 1000
    (actual,) = Lattice(SMALL_VOCABULARY, pa.array(["c" * 100_000])).log_likelihoods(
        table
    )[0]
    assert actual == pytest.approx(
        100_000 * math.log(table[SMALL_VOCABULARY.pieces.index(b"c"), 0])
    )


def test_training_increases_likelihood(labelled, vocabulary, model):
    texts = pa.array([random_text(n, 40, ALPHABETS["cc"]) for n in range(9)])
    one_step_model = fit_language_model(labelled, vocabulary, iterations=1)
    baseline = one_step_model.log_likelihoods(texts).sum(axis=0)
    assert model.languages == ("aa", "bb", "cc")
    assert baseline[-1] < baseline[2] < model.log_likelihoods(texts).sum(axis=0)[2]


def test_classifies_unseen_and_edge_case_texts(spark, model):
    mixed_language_text = random_text(1, 2000, ALPHABETS["aa"]) + random_text(
        2, 60_000, ALPHABETS["bb"]
    )
    cases = [
        (random_text(f"new {n}", 8, a).upper(), lang)
        for lang, a in ALPHABETS.items()
        for n in "xy"
    ]
    cases += [(None, "und"), ("", "und"), ("1 + 1 \N{COMBINING ACUTE ACCENT}", "und")]
    cases += [(mixed_language_text, "bb"), cases[0]]
    docs = with_conflicting_columns(
        frame(spark, cases, LABELLED_SCHEMA), "lang_pred score row found"
    )
    predictions = identify_languages(docs, model)
    assert predictions.columns == ["text", "lang", "row", "found", "lang_pred", "score"]
    rows = predictions.collect()
    assert len(rows) == len(cases) and all(row.lang_pred == row.lang for row in rows)
    assert all(
        row.score == 0 if row.lang == "und" else 0.9 < row.score <= 1 for row in rows
    )
    assert_same_rows(filter_by_language(docs, model), docs.filter("lang != 'und'"))
    filtered = filter_by_language(docs, model, languages=["cc"])
    assert executed_plan(filtered).count("ArrowEvalPython") == 1
    assert_same_rows(filtered, docs.filter("lang = 'cc'"))


def test_save_and_load_preserves_predictions(spark, tmp_path, vocabulary, model):
    path = str(tmp_path / "languages.npz")
    texts = pa.array(["list", "ruin", "prop"])
    model.save(spark, path)
    assert LanguageModel.load(spark, path, vocabulary).predict(texts) == model.predict(
        texts
    )
    with pytest.raises(ValueError, match="another vocabulary"):
        LanguageModel.load(spark, path, SMALL_VOCABULARY)


def test_filters_out_unseen_script(spark, model):
    assert (
        filter_by_language(
            make_documents_df(spark, [(1, "совсем другой язык")]), model
        ).count()
        == 0
    )


def test_breaks_ties_alphabetically(spark):
    tied_docs = frame(
        spark, [("abab baba " * 9, "y"), ("abab baba " * 9, "x")], LABELLED_SCHEMA
    )
    row = identify_languages(
        tied_docs, fit_language_model(tied_docs, SMALL_VOCABULARY, iterations=1)
    ).first()
    assert (row.lang_pred, row.score) == ("x", pytest.approx(0.5))


def test_handles_empty_input(spark, model):
    empty = frame(spark, [], LABELLED_SCHEMA)
    assert identify_languages(empty, model).collect() == []
    docs = make_documents_df(spark, [(1, "text"), (2, "12")])
    untrained = fit_language_model(empty, SMALL_VOCABULARY)
    assert_same_rows(
        identify_languages(docs, untrained).drop(*docs.columns), [("und", 0.0)] * 2
    )
    assert_same_rows(filter_by_language(docs, untrained), [(1, "text")])


def test_held_out_accuracy_on_corpus(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "10000")
    input_dir = data_dir("sf0.01")
    labels = dict(
        queries.read_table(spark, input_dir, "documents")
        .select("doc_id", "lang")
        .collect()
    )
    rows = queries.document_languages(spark, input_dir).collect()
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels}
    assert {row.doc_id: row.held_out for row in rows} == held_out
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
