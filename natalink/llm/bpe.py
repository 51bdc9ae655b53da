"""Byte-pair encoding and decoding of a corpus, with a vocabulary in ``tokenizer.json`` format.

Each word is a doubly linked list of symbols. A priority queue orders adjacent pairs by merge rank;
entries invalidated by an earlier merge are skipped, so a word of n symbols takes O(n log n).
Decoding concatenates vocabulary strings. Neither operation requires a shuffle.

Only normalization and pre-tokenization are delegated to the ``tokenizers`` package, because token
ids depend on the exact Unicode tables it was built with.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from natalink.llm.frames import column, apply_text_udf, with_struct_fields
from natalink.llm.text import (
    SLICE_BYTES,
    MemoizedFunction,
    concat_lists,
    filter_lists,
    list_lengths,
    build_list_array,
    raw_bytes,
    slice_by_size,
)
from natalink.runtime.session import ship_package

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
# Possible leading bytes of a Unicode whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"


class BytePairCodec:
    """BPE codec with a fixed vocabulary and merges. Only its JSON is serialized to executors."""

    def __init__(self, definition: str):
        self._definition = definition
        spec = json.loads(definition)
        model = spec["model"]
        _validate_tokenizer_spec(spec)
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._ids = model["vocab"] | self._special
        self._suffix = model.get("end_of_word_suffix") or ""
        self._decodes_bytes = spec["decoder"] is not None
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._ranks = {
            (self._ids[a], self._ids[b]): rank for rank, (a, b) in enumerate(merges)
        }
        self._merged = [self._ids[a + b] for a, b in merges]

        empty_vocab_spec = spec | {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(empty_vocab_spec))
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        if self._words("a b") != self._words("a") + self._words(" b"):
            raise ValueError("Unsupported tokenizer: a space must start a new word")

    @classmethod
    def from_file(cls, path: str) -> BytePairCodec:
        return cls(Path(path).read_text(encoding="utf-8"))

    def __reduce__(self):
        return type(self), (self._definition,)

    def merge(self, word: str) -> list[int]:
        """Return a word's token ids, merging the lowest-rank pair first and the leftmost on ties."""
        ranks, merged_ids = self._ranks, self._merged
        symbols = [
            *map(self._ids.get, word[:-1]),
            self._ids.get(word[-1] + self._suffix),
        ]
        if None in symbols:
            symbols = [symbol for symbol in symbols if symbol is not None]
        pair_ranks = enumerate(map(ranks.get, pairwise(symbols)))
        queue = [(rank, index) for index, rank in pair_ranks if rank is not None]
        heapify(queue)
        # None is the sentinel at both ends of the list and the tombstone for merged symbols.
        symbols.append(None)
        prev_links = list(range(-1, len(symbols)))
        next_links = list(range(1, len(symbols) + 1))
        while queue:
            rank, left = heappop(queue)
            right = next_links[left]
            if ranks.get((symbols[left], symbols[right])) != rank:
                continue
            symbols[left], symbols[right] = (symbol := merged_ids[rank]), None
            prev_index = prev_links[left]
            next_index = next_links[right]
            next_links[left], prev_links[next_index] = next_index, left
            if (rank := ranks.get((symbols[prev_index], symbol))) is not None:
                heappush(queue, (rank, prev_index))
            if (rank := ranks.get((symbol, symbols[next_index]))) is not None:
                heappush(queue, (rank, left))
        return [symbol for symbol in symbols if symbol is not None]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, memoizing repeated segments and words."""
        segments, segment_counts = self._cut_before_words(texts)
        return concat_lists(self._stretch_ids(segments), segment_counts)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, joining with spaces if no decoder is configured."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        ids = filter_lists(ids, (flat_ids >= 0) & (flat_ids < len(self._strings)))
        token_bytes = build_list_array(
            self._strings.take(ids.flatten()), list_lengths(ids)
        )
        return pc.binary_join(token_bytes, b"" if self._decodes_bytes else b" ")

    def _cut_before_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at each space that precedes a word, a boundary that no token can span."""
        data, offsets = raw_bytes(texts)
        starts_word = np.ones(256, bool)
        starts_word[
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in self._special)]
        ] = False
        is_boundary = np.zeros(len(data) + 1, bool)
        space_offsets = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[space_offsets] = starts_word[data[space_offsets + 1]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        segments = pa.StringArray.from_buffers(
            len(boundaries) - 1, *map(pa.py_buffer, (boundaries, data))
        )
        return segments, np.diff(np.searchsorted(boundaries, offsets))

    def _words(self, text: str) -> list[str]:
        """Pre-tokenize text into words in the byte-level alphabet.

        That alphabet has no space character, so a leading space marks a special token.
        """
        words = []
        for index, part in enumerate(self._around_special.split(text)):
            if index % 2:
                words.append(f" {part}")
            else:
                words += [word for word, _ in self._pre_tokenize(self._normalize(part))]
        return words

    @cached_property
    def _stretch_ids(self) -> MemoizedFunction:
        def encode_word(word: str) -> list[int]:
            return [self._special[word[1:]]] if word[0] == " " else self.merge(word)

        def encode_words(words: pa.Array) -> pa.Array:
            return pa.array(map(encode_word, words.to_pylist()), pa.list_(pa.int32()))

        def encode_segments(segments: pa.Array) -> pa.Array:
            words = pa.array(
                map(self._words, segments.to_pylist()), pa.list_(pa.string())
            )
            return concat_lists(
                encode_words_cached(words.flatten()), list_lengths(words)
            )

        encode_words_cached = MemoizedFunction(encode_words)
        return MemoizedFunction(encode_segments)

    @cached_property
    def _strings(self) -> pa.Array:
        token_bytes = [b""] * (max(self._ids.values()) + 1)
        to_latin1 = _byte_alphabet()
        for token, token_id in self._ids.items():
            if self._decodes_bytes and token not in self._special:
                token_bytes[token_id] = token.translate(to_latin1).encode("latin-1")
            else:
                token_bytes[token_id] = token.encode()
        return pa.array(token_bytes, pa.binary())


def encode(docs: DataFrame, codec: BytePairCodec, text_col: str = "text") -> DataFrame:
    """Tokenize each text into a ``token_ids`` column, replacing any existing column of that name.

    There is no truncation, padding or token insertion; special tokens in the text map to their ids.
    Null or empty text yields no ids. Rows are encoded independently, so duplicates are preserved and
    empty input produces empty output.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)
    ids = apply_text_udf(
        docs.sparkSession,
        text_col,
        lambda texts: broadcast_codec.value.encode(texts),
        "array<int>",
    )
    return with_struct_fields(docs, F.struct(ids.alias("token_ids")))


def decode(
    encoded_df: DataFrame, codec: BytePairCodec, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` text column, replacing any existing column of that name.

    A null list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8
    sequences are replaced with U+FFFD.
    """
    ship_package(encoded_df.sparkSession)
    broadcast_codec = encoded_df.sparkSession.sparkContext.broadcast(codec)

    @F.arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for batch_slice in slice_by_size(list_lengths(id_lists), SLICE_BYTES // 4):
                yield broadcast_codec.value.decode(id_lists[batch_slice])

    id_lists = F.coalesce(column(ids_col), F.array())
    return with_struct_fields(
        encoded_df, F.struct(_decode_utf8(decode_batches(id_lists)).alias("decoded"))
    )


def round_trip(
    docs: DataFrame, codec: BytePairCodec, text_col: str = "text"
) -> DataFrame:
    """Apply :func:`encode` and :func:`decode` in one pass to show the text as a model sees it."""
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = broadcast_codec.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, broadcast_codec.value.decode(ids)], ["token_ids", "decoded"]
        )

    result = apply_text_udf(
        docs.sparkSession,
        text_col,
        encode_and_decode,
        "token_ids array<int>, decoded binary",
    )
    return with_struct_fields(docs, result).withColumn(
        "decoded", _decode_utf8(F.col("decoded"))
    )


def _decode_utf8(data: Column) -> Column:
    return F.make_valid_utf8(data.cast("string"))


def _byte_alphabet() -> dict[int, int]:
    """Map byte-level BPE's placeholder code points (U+0100 onward) back to unprintable bytes."""
    unprintable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {256 + index: byte for index, byte in enumerate(unprintable)}


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    errors = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    for token in spec["added_tokens"]:
        errors += [option for option in _UNSUPPORTED_TOKEN_OPTIONS if token.get(option)]
    if model.get("type", "BPE") != "BPE":
        errors.append(model["type"])
    if "ByteLevel" not in json.dumps(spec["pre_tokenizer"]):
        errors.append("no byte-level alphabet")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        errors.append(f"{spec['decoder']['type']} decoder")
    if errors:
        raise ValueError(f"Unsupported tokenizer: {', '.join(errors)}")
