from tokenizers import Tokenizer

import corpus_pipeline
from natalink.llm.frames import stored, get_tokenizer_path
from natalink.llm.queries import TOKENIZER
from tests.llm.corpora import random_text, with_conflicting_columns
from tests.support import assert_same_rows, frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = random_text("footer", 8)
ITEM = random_text("item", 20)


def make_corpus(spark, input_dir, records):
    rows = [
        (doc_id, text, lang, None, text and len(text) or None)
        for doc_id, text, lang in records
    ]
    items = frame(spark, [(1, ITEM)], "item_id long, text string")
    items.write.parquet(f"{input_dir}/benchmark.parquet")
    return frame(spark, rows, DOCUMENTS_SCHEMA)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    long_text = random_text("long", 3000)
    records = [
        (doc_id, f"{random_text(doc_id, 60)}\n{FOOTER}", "xx") for doc_id in range(1, 7)
    ]
    records += [
        (10, None, "xx"),
        (11, "", None),
        (12, "4 + 4", "xx"),
        (13, "совсем другой язык", None),
        (20, FOOTER, "xx"),
        (30, long_text, None),
        (31, f"{long_text} more", "xx"),
        (30, long_text, None),
        (32, random_text(2, 60), "xx"),
        (40, f"{random_text(40, 60)} {ITEM}", "xx"),
        (None, random_text("no id", 60), "xx"),
    ]
    docs = with_conflicting_columns(
        make_corpus(spark, tmp_path, records), "score removed_lines rest ref kept row"
    )
    remaining_ids = [doc_id for doc_id, _, _ in records]
    dropped_by_stage = [[10, 11, 12, 13], [20], [30, 31, 32], [40]]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], dropped_by_stage, strict=True
    ):
        result = stored(stage(spark, docs, str(tmp_path)), name)
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert result.dtypes == docs.dtypes
        assert_same_rows(
            result.select("doc_id"), [(doc_id,) for doc_id in remaining_ids]
        )
        docs = result

    rows = {row.doc_id: row for row in docs.collect()}
    assert [doc_id for doc_id, row in rows.items() if FOOTER in row.text] == [1]
    assert all(row.n_chars == len(row.text) for row in rows.values())
    assert (rows[2].removed_lines, rows[2].rest) == ("my removed_lines", "my rest")
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER))
    token_ids_by_doc = {
        doc_id: tokenizer.encode(row.text).ids for doc_id, row in rows.items()
    }
    encoded = corpus_pipeline.tokenize(spark, docs, str(tmp_path))
    assert_same_rows(
        encoded.select("doc_id", "token_ids", "n_tokens", "decoded"),
        [
            (doc_id, ids, len(ids), tokenizer.decode(ids))
            for doc_id, ids in token_ids_by_doc.items()
        ],
    )


def test_handles_empty_corpus(spark, tmp_path):
    make_corpus(spark, tmp_path, []).write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.collect() == [] and "token_ids" in result.columns
