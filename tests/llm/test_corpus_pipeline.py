import random

import pyarrow as pa

import corpus_pipeline
from lotworth.llm.bpe import ByteBpe, Decoder
from lotworth.sources.storage import stored
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    create_documents_df,
    random_text,
    with_clashing_columns,
    replace_random_words,
)


def write_corpus(spark, folder, doc_rows, benchmark_rows):
    docs = create_documents_df(spark, doc_rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    with_clashing_columns(docs).write.parquet(f"{folder}/documents.parquet")
    create_documents_df(spark, benchmark_rows).toDF("item_id", "text").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    first, second, third, footer, item = (
        random_text(rng, n) for n in (200, 50, 60, 8, 30)
    )
    clean_texts = {
        1: f"{first}\n{footer}",
        2: second,
        3: third,
        None: random_text(rng, 50_000),
    }
    rows = [
        *(clean_texts | {2: f"{footer}!\n{second}"}).items(),
        (3, third),
        (10, random_text(rng, 50).replace(" ", "### ")),
        (11, first),
        (12, replace_random_words(rng, first, 2)),
        (13, f"{random_text(rng, 40)} {item} {random_text(rng, 40)}"),
        *enumerate(EDGE_CASE_TEXTS, 20),
    ]
    docs = write_corpus(spark, tmp_path, rows, [(0, item)])
    schema, remaining_bad_ids = docs.schema, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)))
        actual = docs.collect()
        assert docs.schema == schema
        assert all(row.n_chars == len(row.text) for row in actual)
        assert_clashing_columns_survive(actual)
        remaining_bad_ids[name] = {row.doc_id for row in actual} - set(clean_texts)
    assert list(remaining_bad_ids.values()) == [{11, 12, 13}, {12, 13}, {13}, set()]

    encoded = corpus_pipeline.tokenize(spark, docs, str(tmp_path)).collect()
    decoder = Decoder(ByteBpe.from_rank_file())
    assert len(encoded) == len(clean_texts)
    assert {
        r.doc_id: decoder.bytes_of(pa.array(r.token_ids)).decode() for r in encoded
    } == clean_texts
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) for row in encoded
    )


def test_rule_filter_drops_unlabelled_documents_predicted_toxic(spark, tmp_path):
    text = random_text(random.Random(1), 40)
    # "grawlix" is a placeholder for a toxic word.
    rows = [(i, text + " grawlix, you grawlix" * (i % 2)) for i in range(60)]
    docs = write_corpus(spark, tmp_path, rows, [])
    labels = spark.range(40).selectExpr("id AS doc_id", "id % 2 AS toxic")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    actual = corpus_pipeline.filter_by_rules(spark, docs, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in actual) == list(range(0, 60, 2))


def test_pipeline_returns_no_rows_when_all_documents_are_filtered_out(spark, tmp_path):
    write_corpus(spark, tmp_path, list(enumerate(EDGE_CASE_TEXTS)), [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
