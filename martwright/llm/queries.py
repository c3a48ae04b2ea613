"""Jobs that run each corpus operator on a directory of Parquet tables with production settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars) and, as needed,
``labels`` (doc_id, quality), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding,
label). For operators that produce text or files, the job reports digests of the output.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from martwright.llm.decontamination import find_contamination
from martwright.llm.embedding_dedup import link_similar_vectors
from martwright.llm.jaccard_join import link_similar_texts
from martwright.llm.licenses import scan_licenses
from martwright.llm.packing import build_sequences, pack_documents
from martwright.llm.quality import fit_quality_model
from martwright.llm.repeats import remove_repeats
from martwright.llm.secrets import find_secrets
from martwright.llm.sharding import assign_shards
from martwright.llm.token_files import read_token_files, write_token_files
from martwright.llm.tokens import Encoder
from martwright.operators.frames import project
from martwright.session import apply_defaults
from martwright.storage import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_TOKEN_ID = 1
NUM_SHARDS = 40

# Capped to limit memory: an executor and its Python workers hold several copies of each batch.
_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table, applying the job defaults to any unset session configs."""
    if spark.conf.get(_ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_SETTING, "4m")
    return apply_defaults(spark).read.parquet(f"{corpus_dir}/{name}.parquet")


def load_default_encoder(tokenizer_dir: str | None = None) -> Encoder:
    """Load the production tokenizer from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return Encoder(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def held_out() -> Column:
    """Return whether ``doc_id`` is in the third of ids whose labels are held out for evaluation."""
    return expr("crc32(binary(string(doc_id))) % 3 <=> 1")


def near_duplicate_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Link and cluster near-duplicate embeddings within each label (cosine threshold 0.93)."""
    return link_similar_vectors(read_table(spark, corpus_dir, "embeddings"))


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training without the held-out labels."""
    docs = read_table(spark, corpus_dir, "documents")
    model = fit_quality_model(
        docs, read_table(spark, corpus_dir, "labels").where(~held_out())
    )
    return model.score(docs).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def secret_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report secrets per document: counts by kind, a digest of pattern matches, and all spans."""
    spans_sql = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    count_sql = "bigint(size(filter(secrets, s -> s.kind = '{}')))".format
    pattern_matches = "filter(secrets, s -> s.kind != 'entropy')"
    return project(
        find_secrets(read_table(spark, corpus_dir, "documents")),
        "doc_id",
        n_assign=count_sql("assign"),
        n_access=count_sql("access"),
        n_hex=count_sql("hex"),
        base_sha256=f"sha2({spans_sql(pattern_matches)}, 256)",
        spans=spans_sql("secrets"),
        n_entropy=count_sql("entropy"),
    )


def license_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the licenses detected in each document and their match positions."""
    scanned = scan_licenses(read_table(spark, corpus_dir, "documents"))
    return project(
        scanned,
        "doc_id",
        "licenses",
        "license_matches",
        n_matches="bigint(size(license_matches))",
    )


def near_duplicate_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Link and cluster near-duplicate documents (Jaccard threshold 0.8 on five-word shingles)."""
    return link_similar_texts(read_table(spark, corpus_dir, "documents")).drop("digest")


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report per-document removal statistics from deduplicating passages of 100 bytes or more."""
    return project(
        remove_repeats(read_table(spark, corpus_dir, "documents")),
        "doc_id",
        n_bytes="bigint(coalesce(octet_length(text), 0))",
        n_removed="aggregate(removed, 0L, (total, span) -> total + span.end - span.start)",
        n_spans="bigint(size(removed))",
        kept_sha256="sha2(kept, 256)",
    )


def token_stream(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write the corpus as Huffman-coded token files, then read back and summarize each document."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, corpus_dir, "documents"),
        output_dir,
        load_default_encoder(),
        END_TOKEN_ID,
    )
    decoded = read_token_files(spark, output_dir)
    return project(decoded, "doc_id", "start", "n_tokens", ids_crc32="crc32(ids)")


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return project(
        find_contamination(docs, benchmark),
        "doc_id",
        "n_words",
        n_hit="bigint(size(hit_words))",
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
        contaminated="size(hit_words) > 0",
    )


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each chunk's position."""
    return pack_documents(
        read_table(spark, corpus_dir, "documents"), load_default_encoder()
    )


def training_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Build the sequences of ``packed_sequences`` with their token ids, ready for training."""
    return build_sequences(
        read_table(spark, corpus_dir, "documents"), load_default_encoder(), END_TOKEN_ID
    )


def document_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document a shard and slot, with shard row counts differing by at most one.

    The ``law`` column records this balancing policy as ``rows``. Because loads are bounded, the
    shard cannot be derived from the id alone, so ``grown_shard`` is null.
    """
    doc_metadata = project(
        read_table(spark, corpus_dir, "documents"),
        "doc_id",
        size="coalesce(octet_length(text), 0) + 16L",
        text_crc32="crc32(binary(coalesce(text, '')))",
    )
    assigned = assign_shards(
        doc_metadata, "doc_id", NUM_SHARDS, tie_break=["size", "text_crc32"]
    )
    return project(
        assigned,
        *doc_metadata.columns,
        "'rows' AS law",
        "shard",
        "slot",
        grown_shard="int(NULL)",
    )
