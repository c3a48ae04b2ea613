"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the corpus directory containing
``documents``, ``labels`` and ``benchmark``. Each consumes the full output of the previous stage,
and all but the last preserve the input columns. Empty input produces empty output at every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from martwright.llm.decontamination import drop_contaminated, find_contamination
from martwright.llm.jaccard_join import deduplicate_by_class, link_similar_texts
from martwright.llm.packing import pack_documents
from martwright.llm.quality import fit_quality_model
from martwright.llm.queries import load_default_encoder, held_out, read_table
from martwright.llm.secrets import redact_secrets
from martwright.session import build_session
from martwright.storage import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the compression classifier. Null text is treated as empty.

    If there are no usable labels, all documents are kept. Duplicate rows get the same result.
    """
    labels = read_table(spark, sf_dir, "labels").where(~held_out())
    return fit_quality_model(docs, labels).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, similar texts and repeated rows, keeping the smallest id."""
    return deduplicate_by_class(docs, link_similar_texts(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with a benchmark item. Null and empty texts never match."""
    return drop_contaminated(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in each text and recompute ``n_chars``. Nulls are preserved."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences; null or empty text yields only the end token."""
    return pack_documents(docs, load_default_encoder())


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on ``documents`` and return the packing result.

    Each stage's output is written to a new Parquet directory named after the stage, under
    ``output_dir`` (default: the shared scratch space), and read back as the next stage's input.
    The second-to-last output contains the texts that were packed.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = output_dir or new_scratch_path(spark, "pipeline")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="folder that gets each stage's result")
    args = parser.parse_args()
    run_pipeline(build_session(), args.corpus, args.output)
