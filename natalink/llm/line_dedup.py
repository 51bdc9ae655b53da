"""Remove boilerplate lines, including those with variable fields, using a log-template parse tree.

As in Drain (He et al., 2017), a fixed-depth tree routes each line to a leaf by its token count and
leading tokens; tokens containing a digit or an address are always treated as variable. Unlike
Drain, templates are derived from field counts, so the result is independent of input order. A
field's support is the number of lines in the leaf with the same token at that position. Fields with
much lower support than the rest of their line become wildcards, and lines whose template appears in
many documents are dropped.

Lines are sorted by leaf and processed in batches. A leaf contained in one batch is resolved
locally. The first and last leaves of a batch, which include every large leaf, have their field
counts aggregated across batches.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalink.functions.cells import quoted
from natalink.llm.frames import (
    salted_join,
    document_ref,
    map_batches,
    stored,
    text_or_empty,
    unpack_rows,
)
from natalink.llm.text import (
    GOLDEN_GAMMA,
    hash_strings,
    list_lengths,
    build_list_array,
    mix64,
    lengths_to_offsets,
    ragged_indices,
    split_tokens,
    slice_texts_by_bytes,
)
from natalink.runtime.scratch import release_materialized

WILDCARD = "<*>"
_VARIABLE = r"\pN|@|://"


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for detecting recurring line templates.

    A template is recurring if it appears in at least ``min_documents`` distinct texts. Identical
    texts count once, since document deduplication handles them. ``min_similarity`` is the minimum
    fraction of a line's fields that must be shared with other lines in its leaf.
    """

    min_documents: int = 5
    leading_tokens: int = 2
    min_similarity: float = 0.7


def find_recurring_templates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Return each recurring ``template`` with ``n_documents`` and ``n_lines`` to preview removals."""
    lines = _assign_line_templates(docs, key, text, settings)
    return _count_recurring_templates(lines, "template", settings).drop("first")


def drop_recurring_lines(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    settings: TemplateSettings = TemplateSettings(),
    keep_first: bool = False,
) -> DataFrame:
    """Remove lines matching recurring templates, returning every row with a ``removed_lines`` count.

    With ``keep_first``, a template's lines are retained in the document with the smallest key, so
    one copy of widely quoted text remains. Null keys sort first, and the text hash breaks ties.

    Lines are split on line feeds and may have any length. Blank lines and null or empty texts are
    preserved; a text with all its lines removed becomes empty. Rows with null or duplicate keys are
    evaluated on their own text. Other columns pass through, but an existing ``removed_lines``
    column is replaced. Empty input produces empty output.
    """
    line_templates = _assign_line_templates(docs, key, text, settings)
    lines = line_templates.select(
        "ref", "line_no", F.xxhash64("template").alias("template_id")
    )
    lines_to_drop = salted_join(
        lines,
        _count_recurring_templates(lines, "template_id", settings),
        ["template_id"],
        "ref",
    )
    if keep_first:
        lines_to_drop = lines_to_drop.filter("ref != first")
    removals_by_doc = stored(
        lines_to_drop.groupBy("ref").agg(F.collect_set("line_no").alias("cut")),
        "line-cuts",
    )
    release_materialized(line_templates)

    rows = docs.select(F.struct("*").alias("row"), document_ref(key, text).alias("ref"))
    original_text = F.col("row")[text]
    lines = F.when(F.col("cut").isNotNull(), F.split(original_text, "\n"))
    retained_lines = F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), cut), i -> lines[i])"
    )
    cleaned_text = F.when(F.col("cut").isNull(), original_text).otherwise(
        F.array_join(retained_lines, "\n")
    )
    removed_count = F.coalesce(F.array_size("cut"), F.lit(0)).alias("removed_lines")
    cleaned_rows = (
        rows.join(removals_by_doc, "ref", "left")
        .withColumn("lines", lines)
        .select(
            F.col("row").withField(quoted(text), cleaned_text).alias("row"),
            F.struct(removed_count).alias("added"),
        )
    )
    return unpack_rows(cleaned_rows)


class _TokenFields:
    """Tokens for a batch of lines, each with a hash of its leaf, position and value."""

    def __init__(self, lines: pa.RecordBatch):
        tokens = split_tokens(lines["line"])
        self._tokens = tokens.flatten()
        self._lengths = list_lengths(tokens)
        self._line, positions = ragged_indices(self._lengths)
        self._values = _hash_tokens(self._tokens)
        leaf_hashes = lines["leaf"].to_numpy().view(np.uint64)[self._line]
        position_hashes = mix64(leaf_hashes + GOLDEN_GAMMA * positions.view(np.uint64))
        self.hashes = mix64(position_hashes + self._values).view(np.int64)

    def templates(self, support: np.ndarray, settings: TemplateSettings) -> pa.Array:
        """Return each line's template, or null if the line shares too few fields to recur."""
        min_shared_fields = (
            np.ceil(settings.min_similarity * self._lengths - 1e-9).astype(int).clip(1)
        )
        support_desc = support[np.lexsort((-support, self._line))]
        line_support = support_desc[
            lengths_to_offsets(self._lengths)[:-1] + min_shared_fields - 1
        ]
        is_constant = (support >= settings.min_documents) & (
            2 * support > line_support[self._line]
        )
        is_constant &= self._values != 0
        # Lines with mostly variable fields, such as table rows, only match exact duplicates.
        is_data = (
            2 * np.bincount(self._line, is_constant, len(line_support)) < self._lengths
        )
        tokens = pc.if_else(is_constant | is_data[self._line], self._tokens, WILDCARD)
        templates = pc.binary_join(
            build_list_array(tokens.cast(pa.string()), self._lengths), " "
        )
        return pc.if_else(line_support >= settings.min_documents, templates, None)


def _hash_tokens(tokens: pa.Array) -> np.ndarray:
    """Hash each token, returning 0 for tokens that match the variable pattern."""
    is_variable = pc.match_substring_regex(tokens, _VARIABLE).to_numpy(
        zero_copy_only=False
    )
    return hash_strings(tokens) * ~is_variable


def _count_recurring_templates(
    lines: DataFrame, template_col: str, settings: TemplateSettings
) -> DataFrame:
    counts = lines.groupBy(template_col).agg(
        F.count_distinct("ref.text_hash").alias("n_documents"),
        F.count("*").alias("n_lines"),
        F.min("ref").alias("first"),
    )
    return counts.filter(F.col("n_documents") >= settings.min_documents)


def _assign_line_templates(
    docs: DataFrame, key: str, text: str, settings: TemplateSettings
) -> DataFrame:
    """Materialize ``ref``, ``line_no`` and ``template`` for each candidate recurring line."""
    texts = docs.select(
        document_ref(key, text).alias("ref"), text_or_empty(text).alias("text")
    )
    lines = _route_to_leaves(texts, settings.leading_tokens)
    sorted_lines = lines.repartitionByRange(
        "leaf", "ref", "line_no"
    ).sortWithinPartitions("leaf")
    batches = stored(
        _resolve_batch_local_templates(sorted_lines, settings), "line-batches"
    )
    local_templates = batches.select("ref", "line_no", "template")
    cross_batch_templates = _resolve_cross_batch_templates(
        batches.filter("line IS NOT NULL").drop("template"), settings
    )
    line_templates = stored(
        local_templates.union(cross_batch_templates).filter("template IS NOT NULL"),
        "line-templates",
    )
    release_materialized(batches)
    return line_templates


def _route_to_leaves(texts: DataFrame, depth: int) -> DataFrame:
    """Return each non-blank line with the hash of its parse tree path as ``leaf``."""

    def route_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row_slice in slice_texts_by_bytes(batch["text"]):
            lines = pc.split_pattern(batch["text"][row_slice], "\n")
            doc_indices, line_no = ragged_indices(list_lengths(lines))
            tokens = split_tokens(lines.flatten())
            token_counts = list_lengths(tokens)
            leaf_hashes = mix64(token_counts.astype(np.uint64))
            for level in range(depth):
                line_indices = np.flatnonzero(token_counts > level)
                level_tokens = tokens.flatten().take(
                    lengths_to_offsets(token_counts)[line_indices] + level
                )
                leaf_hashes[line_indices] = mix64(
                    leaf_hashes[line_indices] + _hash_tokens(level_tokens)
                )
            yield pa.record_batch(
                {
                    "ref": batch["ref"][row_slice].take(doc_indices),
                    "line_no": line_no.astype(np.int32),
                    "leaf": leaf_hashes.view(np.int64),
                    "line": lines.flatten(),
                }
            ).filter(token_counts > 0)

    ref_type = texts.schema["ref"].dataType.simpleString()
    return map_batches(
        texts, route_batch, f"ref {ref_type}, line_no int, leaf long, line string"
    )


def _resolve_batch_local_templates(
    lines: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Assign ``template`` within each batch, or retain ``line`` if its leaf may span batches."""

    def resolve_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        _, leaf_indices, leaf_sizes = np.unique(
            batch["leaf"], return_inverse=True, return_counts=True
        )
        is_boundary = (leaf_indices == leaf_indices[0]) | (
            leaf_indices == leaf_indices[-1]
        )
        local_lines = batch.filter(
            ~is_boundary & (leaf_sizes[leaf_indices] >= settings.min_documents)
        )
        fields = _TokenFields(local_lines)
        _, field_indices, counts = np.unique(
            fields.hashes, return_inverse=True, return_counts=True
        )
        templates = fields.templates(counts[field_indices], settings)
        local_lines = local_lines.drop_columns("line").append_column(
            "template", templates
        )
        boundary_lines = batch.filter(is_boundary)
        boundary_lines = boundary_lines.append_column(
            "batch", pa.repeat(secrets.randbits(63), len(boundary_lines))
        )
        tables = [
            pa.table(boundary_lines),
            pa.table(local_lines.filter(templates.is_valid())),
        ]
        yield from pa.concat_tables(tables, promote_options="default").to_batches()

    return map_batches(
        lines, resolve_batch, f"{lines.schema.toDDL()}, batch long, template string"
    )


def _resolve_cross_batch_templates(
    lines: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Sum field counts across batches, then join the totals back to assign templates per batch."""

    def count_fields(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for batch_id in rows["batch"].unique():
            fields = _TokenFields(rows.filter(pc.equal(rows["batch"], batch_id)))
            hashes, counts = np.unique(fields.hashes, return_counts=True)
            columns = [pa.repeat(batch_id, len(counts)), hashes, counts]
            yield pa.record_batch(columns, ["batch", "field", "votes"])

    def resolve_batch(batch: pa.Table, batch_support: pa.Table) -> pa.Table:
        fields = _TokenFields(pa.concat_batches(batch.to_batches()))
        field_indices = pc.index_in(
            fields.hashes, batch_support["field"].combine_chunks()
        )
        support = batch_support["support"].take(field_indices).fill_null(0).to_numpy()
        templates = fields.templates(support, settings)
        return batch.select(["ref", "line_no"]).append_column("template", templates)

    partial_counts = stored(
        map_batches(lines, count_fields, "batch long, field long, votes long"),
        "field-votes",
    )
    field_support = partial_counts.groupBy("field").agg(F.sum("votes").alias("support"))
    field_support = field_support.filter(F.col("support") >= settings.min_documents)
    support_by_batch = salted_join(
        partial_counts.drop("votes"), field_support, ["field"], "batch"
    )
    schema = f"{lines.select('ref', 'line_no').schema.toDDL()}, template string"
    return (
        lines.groupBy("batch")
        .cogroup(support_by_batch.groupBy("batch"))
        .applyInArrow(resolve_batch, schema)
    )
