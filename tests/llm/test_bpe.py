import json
from functools import cache
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from natalink.llm import bpe, queries
from natalink.llm.frames import get_tokenizer_path
from tests.llm.corpora import (
    make_documents_df,
    executed_plan,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame

WORD_LEVEL, BYTE_LEVEL = VOCABULARIES = "word_bpe_49k.json", "byte_bpe_50k.json"
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "　",
    "​",
    "\0",
    "'s",
    "'LL",
    "a",
    "aaaa",
    "ΟΔΟΣ",
    "İ",
    "é",
    "́",
    "漢字",
    "🙂",
    "12",
    "½",
    "!?",
    "</w>",
    "<",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
]


@cache
def codec(name):
    return bpe.BytePairCodec.from_file(get_tokenizer_path(name))


@cache
def library(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


def reference_round_trip(name, text):
    ids = library(name).encode(text or "", add_special_tokens=False).ids
    return ids, library(name).decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=6)).map("".join))
)
def test_codec_matches_tokenizers_library(name, texts):
    ids = codec(name).encode(pa.array(texts, pa.string()))
    actual = zip(
        ids.to_pylist(), map(bytes.decode, codec(name).decode(ids).to_pylist())
    )
    assert list(actual) == [reference_round_trip(name, text) for text in texts]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_handles_edge_case_rows(spark, name):
    texts = [
        None,
        "",
        " \n",
        "ab" * 30_000,
        random_text(0, 20_000),
        "".join(FRAGMENTS),
        "x",
        "x",
    ]
    docs = make_documents_df(spark, [(None, text) for text in texts])
    docs = with_conflicting_columns(docs, "token_ids decoded row")
    expected = [
        (None, text, "my row", *reference_round_trip(name, text)) for text in texts
    ]
    assert_same_rows(bpe.round_trip(docs, codec(name)), expected)
    assert_same_rows(bpe.decode(bpe.encode(docs, codec(name)), codec(name)), expected)
    assert bpe.round_trip(make_documents_df(spark, []), codec(name)).collect() == []


def test_byte_level_round_trip_is_lossless():
    texts = pa.array(["".join(FRAGMENTS), " ".join(FRAGMENTS), ""])
    assert (
        codec(BYTE_LEVEL).decode(codec(BYTE_LEVEL).encode(texts)).cast(pa.string())
        == texts
    )


def test_decode_handles_edge_case_token_ids(spark):
    (letter_id,), partial_char_ids = (
        reference_round_trip(BYTE_LEVEL, "a")[0],
        reference_round_trip(BYTE_LEVEL, "漢")[0][:1],
    )
    rows = [
        (None,),
        ([],),
        ([letter_id, None, -1, 10**6, letter_id],),
        (partial_char_ids,),
    ]
    decoded = bpe.decode(frame(spark, rows, "token_ids array<int>"), codec(BYTE_LEVEL))
    assert_same_rows(decoded.select("decoded"), [("",), ("",), ("aa",), ("�",)])


def test_rejects_unsupported_vocabulary():
    spec = json.loads(Path(get_tokenizer_path(WORD_LEVEL)).read_text())
    spec["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        bpe.BytePairCodec(json.dumps(spec))


def test_corpus_token_digests_match_reference(spark, tiny):
    expected = []
    for row in queries.read_table(spark, tiny, "documents").collect():
        ids, decoded = reference_round_trip(WORD_LEVEL, row.text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), decoded)
        )
        expected.append((row.doc_id, len(ids), *digests))
    result = queries.token_digests(spark, tiny)
    assert (
        "Exchange" not in executed_plan(result)
        and executed_plan(result).count("ArrowEvalPython") == 1
    )
    assert_same_rows(result, expected)
