"""From raw documents to training tokens.

Each stage takes (spark, docs, tables_dir) and works on everything its predecessor kept. Between
stages the documents are written as Parquet and read again, so a run can be resumed at any of them.
All but the last return the columns of the documents table.

    from corpus_pipeline import run
    run(spark, "/path/to/tables").write.parquet("/path/to/tokens")
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoledger.llm.byte_pairs import encode_documents, read_ranks
from chronoledger.llm.decontamination import contamination
from chronoledger.llm.near_duplicates import near_duplicate_components
from chronoledger.llm.repeated_bytes import as_text, without_repeats
from chronoledger.llm.tables import stored
from chronoledger.llm.toxicity import toxicity, trained_on


def _listed(docs: DataFrame, found: DataFrame) -> Column:
    """Joins documents with results about them; null ids are ids like any other."""
    return docs["doc_id"].eqNullSafe(found["doc_id"]) & F.xxhash64(docs["text"]).eqNullSafe(found["text_key"])


def without_toxic_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below 0.5, by a model trained on the labelled ones among them; null texts stay."""
    weights = trained_on(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(toxicity(spark, F.col("text"), weights)["score"] < 0.5)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles; of repeated rows, one."""
    kept = near_duplicate_components(docs).where("kept").select("doc_id", "text_key").distinct()
    return docs.join(kept, _listed(docs, kept), "left_semi").dropDuplicates(["doc_id", "text"])


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document without the passages of 100 bytes or more that earlier ones hold; it may be left empty."""
    found = without_repeats(docs).select("row.*", as_text(F.col("kept")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which benchmark items cover less than a twentieth."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    bad = contamination(docs, items).where("contaminated").select("doc_id", "text_key")
    return docs.join(bad, _listed(docs, bad), "left_anti")


def as_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document (little-endian unsigned 32-bit integers) and their number."""
    encoded = encode_documents(docs, read_ranks())
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("benchmark decontamination", without_benchmark_passages),
    ("token encoding", as_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
