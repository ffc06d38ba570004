from lotworth.llm.__main__ import JOBS, main
from tests.llm.corpora import create_documents_df


def test_lists_jobs_with_descriptions(capsys):
    main([])
    assert capsys.readouterr().out.splitlines()[::2] == list(JOBS)
    assert len(JOBS) == 9


def test_runs_job_by_name(spark, tmp_path):
    create_documents_df(spark, [(1, "too short")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(
        ["judge_by_rules", f"--data-dir={tmp_path}", f"--result-dir={tmp_path}/ledger"]
    )
    assert spark.read.parquet(f"{tmp_path}/ledger").select(
        "doc_id", "kept"
    ).first() == (1, False)
