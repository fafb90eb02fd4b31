"""The operators with production settings over the tables of a data folder.

Each job takes a SparkSession and a folder holding ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import secret_scan
from orderlens.llm.chunk_dedup import drop_repeated_passages
from orderlens.llm.decontamination import benchmark_search, contaminated
from orderlens.llm.html_text import extract_main_text
from orderlens.llm.line_templates import drop_template_lines
from orderlens.llm.nearest_neighbours import nearest_neighbours
from orderlens.llm.repeated_bytes import remove_repeated_bytes
from orderlens.llm.sequence_packing import pack_documents
from orderlens.llm.simhash_dedup import near_duplicate_groups
from orderlens.llm.source_divergence import source_divergence
from orderlens.llm.toxicity import fit_severity, labelled_sample, severity
from orderlens.llm.url_rules import Rule, judge_urls
from orderlens.sources.tables import read_table

RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def hex_digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected toxicity severity of every document, learnt from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_severity(labelled_sample(docs, read_table(spark, data_dir, "labels")))
    return docs.select("doc_id", severity("text", model).alias("s")).select("doc_id", "s.*")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that occurred before it, and where these were."""
    return drop_repeated_passages(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences: one row per piece, with a checksum of its ids."""
    return with_checksums(pack_documents(read_table(spark, data_dir, "documents"), vocabulary_path())).drop("token_ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "source", "token_ids")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, named by its smallest id."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deciding rule and the verdict for the URL of every page."""
    return judge_urls(read_table(spark, data_dir, "pages"), RULES).drop("url")


def template_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without lines whose template recurs across documents."""
    return drop_template_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds credentials."""
    found = F.col("found")
    base = F.filter(found, lambda s: s["kind"] != "entropy")
    kinds = F.transform(found, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind, _, _ in secret_scan.PATTERNS]
    return (read_table(spark, data_dir, "documents").select("doc_id", secret_scan.secret_spans("text").alias("found"))
            .select("doc_id", *counts, hex_digest(secret_scan.joined(base)).alias("base_sha256"),
                    secret_scan.joined(found).alias("spans")))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 100 = 0"), vectors)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    search = benchmark_search(read_table(spark, data_dir, "benchmark"))
    found = F.col("found")
    return (read_table(spark, data_dir, "documents").select("doc_id", search("text").alias("found"))
            .select("doc_id", "found.n_words", "found.n_hit", F.size("found.item_ids").cast("long").alias("n_items"),
                    hex_digest(F.array_join("found.item_ids", ",")).alias("items_sha256"),
                    contaminated(found).alias("contaminated")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def source_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the vocabularies of each language's sources lie apart, and the terms that mark each source."""
    return source_divergence(read_table(spark, data_dir, "documents"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document are strings of 50 bytes that an earlier one holds, and a digest of the rest."""
    cut = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id", (F.octet_length("kept") + cut).alias("n_bytes"), cut.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
