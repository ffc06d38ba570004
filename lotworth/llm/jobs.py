"""Jobs that apply each operator to a full corpus table and return a compact, auditable result.

A job takes a SparkSession and the data directory. It returns digests in place of texts and token
ids, which is enough to compare two runs or two clusters row by row.
"""

from collections.abc import Iterator
from hashlib import sha256
from operator import add

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotworth.llm.blocklist import fit_corpus_blocklist
from lotworth.llm.bpe import ByteBpe, Decoder
from lotworth.llm.capture_index import add_capture_history, build_capture_index
from lotworth.llm.chat import format_segments, parse_turns, extract_loss_text
from lotworth.llm.decontamination import find_contamination
from lotworth.llm.frames import make_struct
from lotworth.llm.importance import ImportanceModel, resample
from lotworth.llm.line_dedup import dedup_lines
from lotworth.llm.minhash import MinHash
from lotworth.llm.near_dedup import near_duplicate_groups
from lotworth.llm.quality_rules import BASE_RULES, apply_policy, build_ledger, fails_any
from lotworth.llm.sharding import assign_shards
from lotworth.llm.substring_dedup import dedup_substrings
from lotworth.llm.tables import read_corpus_table, sample_labels
from lotworth.llm.warc import read_archives, write_archives
from lotworth.sources.storage import new_session_path


def interleave_shards(
    spark: SparkSession, data_dir: str, shards: int = 24
) -> DataFrame:
    """Assign documents to shards with equal row counts, stratified by source.

    Returns one row per document with its shard, slot, text checksum and size (the text's bytes
    plus eight for the id). ``law`` is "rows" because shards are balanced by row count.
    ``grown_shard`` is null because changing the shard count reassigns all rows.
    """
    sharded = assign_shards(_read_documents(spark, data_dir, "source"), shards)
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each line that is within one edit of an earlier line in the corpus.

    Returns one row per document with the remaining text and the total and removed line counts.
    """
    return dedup_lines(_read_documents(spark, data_dir))


def judge_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics, record the rules each document fails, and apply the default policy.

    Returns one row per document. ``base_failed`` flags texts with fewer than ten words or with over
    20% of their words in repeated passages, which every policy rejects. The blocklist is fitted
    to the words that distinguish documents labelled as toxic.
    """
    blocklist = fit_corpus_blocklist(spark, data_dir)
    rule_results = build_ledger(_read_documents(spark, data_dir), blocklist).drop(
        "text"
    )
    base_failed = fails_any(rule_results["failed_rules"], BASE_RULES)
    return apply_policy(rule_results.withColumn("base_failed", base_failed))


def remove_repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 20
) -> DataFrame:
    """Remove every word covered by a ``window``-word sequence that occurs earlier in the corpus.

    Returns one row per document with the total and removed word counts, the removed spans, and the
    SHA-256 of the remaining words joined by single spaces.
    """
    deduped = dedup_substrings(_read_documents(spark, data_dir), window)
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
    )
    kept_sha256 = F.sha2(F.trim(normalized_text), 256).alias("kept_sha256")
    return deduped.select(
        "doc_id", "n_words", "n_removed", kept_sha256, "removed_spans"
    )


def resample_by_importance(
    spark: SparkSession, data_dir: str, max_target_docs: int = 500_000
) -> DataFrame:
    """Sample the documents most similar to those labelled as high quality.

    The target model is fitted on at most ``max_target_docs`` high-quality documents, sampled by id
    hash, and the raw model on all documents. The sampling fraction is the fraction of labelled
    documents that are high quality. Returns one row per document with its log weight, sampling
    rank and ``kept`` flag.
    """
    docs = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    is_high_quality = F.col("quality") == 1
    (fraction,) = labels.agg(
        F.coalesce(F.avg(is_high_quality.cast("int")), F.lit(1.0))
    ).first()
    target_ids = sample_labels(
        labels.filter(is_high_quality).select("doc_id"), max_target_docs
    )
    target_docs = docs.join(F.broadcast(target_ids), "doc_id", "left_semi")
    return resample(
        docs, ImportanceModel.fit(target_docs, docs), round(fraction * docs.count())
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with a bigram Jaccard similarity of at least 80%, and keep one per group.

    Returns one row per document with its distinct bigram count and the smallest id in its group.
    """
    return near_duplicate_groups(
        _read_documents(spark, data_dir), MinHash(shingle_words=2)
    )


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item.

    Returns one row per document with the matched item ids, the highest similarity, and whether
    the document is kept.
    """
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        (F.size("matches") == 0).alias("kept"),
        F.col("matches.item_id").alias("item_ids"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("similarity"),
    )


def round_trip_conversations(turns: DataFrame, budget: int = 2048) -> DataFrame:
    """Format conversations as training windows, then parse them back from the window text alone.

    Returns one row per conversation with the count and digest of its turns and of the text under
    its loss mask. Unlike the windows, a digest needs the whole conversation in one row. Only
    multi-segment conversations require an extra shuffle for this.
    """

    def parse_window(window: Column) -> Column:
        new_turns = F.filter(
            parse_turns(window.text), lambda _, i: i >= window.repeated_turns
        )
        return make_struct(
            first_turn=window.first_turn,
            turns=F.transform(
                new_turns, lambda t: F.concat_ws("\n", t.role, t.text, F.lit(""))
            ),
            learned=extract_loss_text(window.text, window.loss_spans),
            chars=F.length(window.text),
        )

    segments = format_segments(turns, budget)
    segments = segments.withColumn("windows", F.transform("windows", parse_window))
    sorted_windows = F.sort_array(F.flatten(F.collect_list("windows"))).alias("windows")
    merged = segments.filter(~F.col("is_whole")).groupBy("conv_id").agg(sorted_windows)
    conversations = segments.filter("is_whole").select(merged.columns).union(merged)
    parsed_turns = F.flatten("windows.turns")
    loss_text = F.concat_ws("", "windows.learned")
    return conversations.select(
        "conv_id",
        F.size(parsed_turns).cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", parsed_turns), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        F.aggregate("windows.chars", F.lit(0).cast("long"), add).alias(
            "formatted_chars"
        ),
        F.size("windows").alias("n_windows"),
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, ranks: str | None = None
) -> DataFrame:
    """Round-trip every document through a byte-level BPE tokenizer loaded from a rank file.

    Returns one row per document with its token count and the digests of its ids and decoded bytes.
    """
    tokenizer = ByteBpe.from_rank_file(ranks)
    digests = _token_digests(tokenizer, tokenizer.encode("text")).alias("digests")
    return (
        _read_documents(spark, data_dir)
        .select("doc_id", digests)
        .select("doc_id", "digests.*")
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, read them back, and index them by URL and time.

    Returns one row per page with its payload size and digest, its record type (a response or a
    revisit of another page), and its position in the URL's capture history.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    manifest = write_archives(pages, output_dir or new_session_path(spark, "archives"))
    return add_capture_history(build_capture_index(read_archives(manifest))).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "capture_no",
        "n_captures",
    )


def _read_documents(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", *more
    )


def _token_digests(tokenizer: ByteBpe, ids: Column) -> Column:
    """Return the token count and SHA-256s of the ids (little-endian uint32) and decoded bytes."""

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(tokenizer)
        for batch in batches:
            id_lists = [row.values for row in batch]
            columns = {
                "n_tokens": [len(ids) for ids in id_lists],
                "ids_sha256": [
                    sha256(ids.to_numpy().astype("<u4")).hexdigest() for ids in id_lists
                ],
                "decoded_sha256": [
                    sha256(decoder.bytes_of(ids)).hexdigest() for ids in id_lists
                ],
            }
            yield pa.record_batch(columns).to_struct_array()

    return compute_digests(ids)
