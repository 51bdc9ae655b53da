"""Convert raw documents to token ids in five stages, materializing the output of each stage.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All but
the last preserve the input columns. Extra columns pass through regardless of name, rows with null
or duplicate ids are evaluated on their own text, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalink.llm import bpe
from natalink.llm.decontamination import drop_contaminated
from natalink.llm.frames import stored, get_tokenizer_path
from natalink.llm.language_id import fit_language_model, filter_by_language
from natalink.llm.lattice import PieceVocabulary
from natalink.llm.line_dedup import drop_recurring_lines
from natalink.llm.near_dedup import drop_near_duplicates
from natalink.llm.queries import LANGUAGE_PIECES, TOKENIZER, read_table
from natalink.runtime.scratch import release_materialized
from natalink.runtime.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the ``lang`` labels and drop documents that match none of them.

    Null texts and texts with no letters are also dropped. A null ``lang`` alone does not drop a row.
    """
    vocabulary = PieceVocabulary.from_rank_file(get_tokenizer_path(LANGUAGE_PIECES))
    return filter_by_language(docs, fit_language_model(docs, vocabulary))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines, update ``n_chars`` and drop documents left blank as a result.

    Each recurring line is kept in the first document that contains it. Otherwise, a text with many
    near-duplicates would be removed from all of them before the next stage could keep one copy.
    """
    packed_df = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("rest")
    )
    cleaned_df = drop_recurring_lines(packed_df, keep_first=True)
    cleaned_df = cleaned_df.filter(
        (F.col("removed_lines") == 0) | F.col("text").rlike(r"\S")
    )
    n_chars = F.expr("IF(removed_lines > 0, char_length(text), rest.n_chars)")
    updates = {"text": F.col("text"), "n_chars": n_chars}
    rest = F.col("rest")
    return cleaned_df.select(
        *(updates.get(name, rest[name]).alias(name) for name in docs.columns)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each cluster of exact and near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, their ``decoded`` text and ``n_tokens``."""
    encoded_df = bpe.round_trip(
        docs, bpe.BytePairCodec.from_file(get_tokenizer_path(TOKENIZER))
    )
    return encoded_df.drop("text").withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_docs = docs
        docs = stored(stage(spark, docs, sf_dir), name)
        release_materialized(previous_docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
