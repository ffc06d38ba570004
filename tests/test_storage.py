from pathlib import Path
from unittest.mock import Mock

import pytest

from lotworth import Output
from lotworth.plans.training import train_report_and_save_model
from lotworth.session import get_parallelism
from lotworth.sources.storage import ScratchFolder, new_shared_path, get_shared_folder


def collect_ids(df):
    return sorted(row.id for row in df.collect())


def test_table_can_be_overwritten_with_data_derived_from_itself(spark, tmp_path):
    table = Output(spark, str(tmp_path))
    table.replace(spark.range(3))
    assert collect_ids(table.replace(table.read().selectExpr("id + 10 AS id"))) == [
        10,
        11,
        12,
    ]
    assert collect_ids(Output(spark, str(tmp_path)).read()) == [10, 11, 12]


def test_interrupted_write_keeps_previous_version_current(spark, tmp_path):
    table = Output(spark, str(tmp_path))
    table.replace(spark.range(1))
    with pytest.raises(InterruptedError), table.publishing() as path:
        spark.range(2).write.parquet(path)
        raise InterruptedError
    assert collect_ids(table.read()) == [0]
    assert (
        collect_ids(table.replace(spark.range(3)))
        == collect_ids(table.read())
        == [0, 1, 2]
    )


def test_retention_removes_only_old_versions_from_same_writer(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not a version")
    Output(spark, str(tmp_path)).replace(spark.range(1))
    second_writer = Output(spark, str(tmp_path), keep=2)
    for _ in range(4):
        with second_writer.publishing():
            pass
    assert [version.number for version in second_writer.versions()] == [1, 4, 5]
    assert (tmp_path / "notes.txt").exists()


def test_reading_missing_table_raises_unless_schema_is_given(spark, tmp_path):
    table = Output(spark, str(tmp_path / "absent"))
    assert table.read(spark.range(0).schema).count() == 0
    with pytest.raises(FileNotFoundError):
        table.read()


def list_shared_entries(spark):
    folder = Path(get_shared_folder(spark).removeprefix("file:"))
    return {
        entry.name for entry in folder.iterdir() if not entry.name.startswith("rdd-")
    }


def test_scratch_data_is_removed_on_error(spark):
    before = list_shared_entries(spark)
    with pytest.raises(InterruptedError), ScratchFolder(spark) as scratch:
        assert collect_ids(scratch.store(spark.range(2))) == [0, 1]
        assert list_shared_entries(spark) != before
        raise InterruptedError
    assert list_shared_entries(spark) == before


def test_training_leaves_no_scratch_data(spark, odd, tmp_path):
    before = list_shared_entries(spark)
    train_report_and_save_model(spark, odd, str(tmp_path)).collect()
    assert list_shared_entries(spark) == before


def make_session(master, conf_value=None):
    session = Mock()
    session.conf.get.return_value = conf_value
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_paths_are_unique_and_under_configured_directory():
    session = make_session("yarn", "hdfs:///shared/")
    folders = {new_shared_path(session, "job") for _ in range(2)}
    assert len(folders) == 2
    assert all(folder.startswith("hdfs:///shared/job-") for folder in folders)


def test_only_local_session_falls_back_to_temp_directory():
    assert Path(get_shared_folder(make_session("local[2]"))).is_dir()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session("yarn"))


@pytest.mark.parametrize(
    ("master", "cores", "tasks"),
    [("yarn", 2, 200), ("yarn", 4000, 4000), ("local[2]", 2, 2)],
)
def test_parallelism_is_not_underestimated_during_cluster_startup(master, cores, tasks):
    session = make_session(master, "200")
    session.sparkContext.defaultParallelism = cores
    assert get_parallelism(session) == tasks
