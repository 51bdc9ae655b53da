"""Queries that run each corpus operator on a full table with its production settings.

Every query takes a SparkSession and a directory of Parquet tables: ``documents`` (doc_id, text,
lang), ``pages`` (page_id, url, html), ``labels`` (doc_id, quality, toxic) and ``benchmark``
(item_id, text). Results contain digests instead of long outputs, so runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalink.llm import bpe
from natalink.llm.decontamination import flag_contaminated
from natalink.llm.exact_dedup import find_exact_duplicates
from natalink.llm.frames import salted_join, stored, get_tokenizer_path
from natalink.llm.language_id import fit_language_model, identify_languages
from natalink.llm.lattice import PieceVocabulary
from natalink.llm.line_dedup import drop_recurring_lines
from natalink.llm.near_dedup import find_near_duplicates
from natalink.llm.sharding import assign_shards
from natalink.llm.toxicity import fit_chain, score_toxicity
from natalink.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from natalink.llm.warc import read_archives, write_archives
from natalink.runtime.scratch import scratch_path

LANGUAGE_PIECES = "byte_bpe_multi_50k.tiktoken"
TOKENIZER = "word_bpe_49k.json"
SHARDS = 16
URL_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", is_held_out)
    vocabulary = PieceVocabulary.from_rank_file(get_tokenizer_path(LANGUAGE_PIECES))
    model = fit_language_model(docs.filter("NOT held_out"), vocabulary)
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    codec = bpe.BytePairCodec.from_file(get_tokenizer_path(TOKENIZER))
    return bpe.round_trip(read_table(spark, sf_dir, "documents"), codec).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.expr("sha2(array_join(CAST(token_ids AS array<string>), ' '), 256)").alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
responses AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
        THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM responses
"""


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read them back.

    Revisit records report the payload size and digest of the response they refer to.
    """
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, sf_dir, "pages"), path)
    records = read_archives(spark, path).select(
        F.col("page_id").cast("long"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        F.coalesce("refers_to", "record_id").alias("response_id"),
    )
    records = stored(records, "archived-pages")
    responses = records.filter("record_type = 'response'")
    response_lookup = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = records.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved_revisits = salted_join(
        revisits, response_lookup, ["response_id"], "page_id", "left"
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "response_id"
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot after shuffling into shards balanced by row count."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return assign_shards(docs, SHARDS).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


EXACT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = min(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM texts
WINDOW copies AS (PARTITION BY content)
"""


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the document retained from its exact-duplicate group."""
    duplicate_groups = find_exact_duplicates(read_table(spark, sf_dir, "documents"))
    return duplicate_groups.withColumnRenamed("digest", "text_sha256")


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text without lines whose template recurs across documents."""
    return drop_recurring_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )


URL_RULES_SQL = """
WITH rules(domain, prefix, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
),
urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page by the URL rules, falling back to the label purity of its path template.

    A page whose path ends in the ID of a labelled document is joined to that document's labels. It
    is labelled bad if the document is toxic or low quality; unmatched pages are unlabelled.
    """
    url_doc_id = F.regexp_extract(
        "url", r"^[^?#]*/([0-9]{1,18})(?:\.html|/)?(?:[?#]|\z)", 1
    )
    pages = read_table(spark, sf_dir, "pages").select(
        "page_id", "url", F.nullif(url_doc_id, F.lit("")).cast("long").alias("doc_id")
    )
    labels = read_table(spark, sf_dir, "labels").groupBy("doc_id")
    labels = labels.agg(F.expr("max(quality = 0 OR toxic = 1) AS is_bad"))
    return classify_urls(
        salted_join(pages, labels, ["doc_id"], "page_id", "left"), URL_RULES
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score and flag each document with a classifier chain: spam (low quality), then toxicity."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").withColumn(
        "spam", F.col("quality") == 0
    )
    scored = score_toxicity(docs, fit_chain(docs, labels, ["spam", "toxic"]))
    return scored.select("doc_id", "is_toxic", "toxic_score", "is_spam", "spam_score")


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether it is retained."""
    return find_near_duplicates(read_table(spark, sf_dir, "documents"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or with substituted values."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)
