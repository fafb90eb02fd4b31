"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps of ``docs``; all but the
last return the columns of ``documents``. ``run`` writes each stage's result to the shared
folder and reads it for the next, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import jobs
from orderlens.llm.decontamination import benchmark_search, contaminated
from orderlens.llm.line_templates import drop_template_lines
from orderlens.llm.sequence_packing import pack_documents
from orderlens.llm.simhash_dedup import near_duplicate_groups
from orderlens.llm.storage import stored
from orderlens.llm.toxicity import fit_severity, labelled_sample, severity
from orderlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the severity model does not call toxic."""
    model = fit_severity(labelled_sample(docs, read_table(spark, data_dir, "labels")))
    return docs.where(~severity("text", model)["toxic"])


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines whose template recurs across them; ``n_chars`` follows the text."""
    kept = drop_template_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest id, null coming last.

    Rows count by id and content, so ids that occur several times lose no other text, and of
    fully equal rows one stays.
    """
    content = F.xxhash64(*[docs[name] for name in docs.columns])
    row = F.struct(docs["doc_id"].isNull().alias("unnamed"), "doc_id", content.alias("content"))
    groups = near_duplicate_groups(docs.select(row.alias("doc_id"), "text"), shingle_words=3, max_bits=3)
    marked = stored(groups.groupBy("doc_id.doc_id", "doc_id.content").agg(
        F.every(F.expr("doc_id = component_id")).alias("stays"), F.count("*").alias("n")).where("not stays or n > 1"), "copies")
    same = docs["doc_id"].eqNullSafe(marked["doc_id"]) & (content == marked["content"])
    repeated = docs.join(marked.where("stays"), same, "left_semi").dropDuplicates()
    return docs.join(marked, same, "left_anti").unionByName(repeated)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    search = benchmark_search(read_table(spark, data_dir, "benchmark"))
    return docs.where(~contaminated(search("text")))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences, with their token ids."""
    return jobs.with_checksums(pack_documents(docs, jobs.vocabulary_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_templates", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline_{name}")
    return docs
