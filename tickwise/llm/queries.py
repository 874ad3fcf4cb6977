"""The corpus operators applied to the stored tables, one row per document, page or finding.

Every function takes the session and the folder that holds the tables, and reads a
table as a whole.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import byte_pairs, collocations, decontamination, exact_duplicates, main_text, markov_lm, near_duplicates
from tickwise.llm import quality_rules, secret_scan, sharding, token_alignment, token_counts, web_archives
from tickwise.llm.storage import stored
from tickwise.sources.tables import table_path

VOCABULARY = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def vocabulary_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def pieces_path() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECES)


def fold(folds: int, id_col: str = "doc_id") -> Column:
    """The fold of a document: CRC-32 of its id's decimal digits, modulo the number of folds."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % folds


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of those in known formats, and all spans as text."""
    found = secret_scan.scan_secrets(_table(spark, sf_dir, "documents"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")

    return found.select("doc_id", number("assign").alias("n_assign"), number("access").alias("n_access"),
                        number("hex").alias("n_hex"),
                        F.sha2(written(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"), number("random").alias("n_random"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, with the place of the best window."""
    return decontamination.find_passages(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicates(_table(spark, sf_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document stays for every group of texts that agree but for white space."""
    return exact_duplicates.exact_duplicates(_table(spark, sf_dir, "documents"))


def page_archive_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages and list the records read back from the archives."""
    pages = _table(spark, sf_dir, "pages")
    page = lambda name: F.expr(f"substring({name}, 10)").cast(pages.schema["page_id"].dataType)
    return web_archives.archive_round_trip(pages).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """log10 probabilities of every document under a unigram and a hidden Markov model; a fifth is held out."""
    return markov_lm.score_texts(_table(spark, sf_dir, "documents"), fold(5) == 1)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight shards of documents with nearly equal sizes."""
    placed = sharding.shard_documents(_table(spark, sf_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document, decode it again, and give digests of both."""
    encoded = byte_pairs.encode(_table(spark, sf_dir, "documents"), vocabulary_path())
    encoded = encoded.withColumn("ids_sha256", F.sha2("tokens", 256))
    return byte_pairs.decode(encoded, vocabulary_path()).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def document_section_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every line of every document, counted from one encoding of the whole document."""
    return token_counts.section_tokens(_table(spark, sf_dir, "documents"), vocabulary_path())


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document; the model learns from two thirds of the labelled ones."""
    scored = quality_rules.score_quality(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"),
                                         learn=fold(3, "id") != 1)
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", "predicted")


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of every language whose words occur together most above chance."""
    return collocations.mine_phrases(_table(spark, sf_dir, "documents"))


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    texts = main_text.extract_main_text(_table(spark, sf_dir, "pages").select("page_id", "url", "html"), text_col="text")
    return texts.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def document_token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document, and how usual its pairs of tokens are."""
    aligned = token_alignment.align_tokens(_table(spark, sf_dir, "documents"), vocabulary_path(), pieces_path())
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = stored(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return token_alignment.link_strengths(aligned).select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
