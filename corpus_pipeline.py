"""Corpus pipeline that filters, deduplicates, decontaminates and tokenizes raw documents.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns. See each stage's operator for how it handles null,
empty and very long texts, null and duplicate ids, and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotworth.llm.blocklist import fit_corpus_blocklist
from lotworth.llm.bpe import ByteBpe, encode_documents
from lotworth.llm.decontamination import drop_contaminated
from lotworth.llm.line_dedup import drop_repeated_lines
from lotworth.llm.minhash import MinHash
from lotworth.llm.near_dedup import drop_near_duplicates
from lotworth.llm.quality_rules import drop_rejected
from lotworth.llm.tables import read_corpus_table
from lotworth.sources.storage import ScratchFolder, stored


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy, including all null and empty texts.

    If a ``labels`` table exists, it is used to fit a blocklist of toxic words.
    """
    return drop_rejected(docs, blocklist=fit_corpus_blocklist(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and drop documents left empty."""
    deduped_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with MinHash, using five-word shingles and 80% similarity."""
    return drop_near_duplicates(docs, MinHash(shingle_words=5, min_percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and ``round_trips`` decoding check."""
    return encode_documents(docs, ByteBpe.from_rank_file())


STAGES = [
    ("quality_rules", filter_by_rules),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing intermediate results to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with ScratchFolder(spark) as scratch:
        for stage in intermediate_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))
