from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from priceloom.sinks.commits import Commit, CommitLog
from priceloom.workspace import (
    HadoopFileSystem,
    ScratchScope,
    materialize,
    get_shared_dir,
    write_with_metrics,
)
from tests.support import run_concurrently, shuffle_sizes


def session(master, folder):
    spark = Mock()
    spark.conf.get.return_value = folder
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_shared_dir_is_read_from_spark_config():
    assert get_shared_dir(session("yarn", "hdfs:///shared/")) == "hdfs:///shared"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_must_be_configured_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session(master, None))


def test_materialize_writes_to_shared_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_dir(spark).removeprefix("file:") in file for file in files
    )


def test_scratch_scope_deletes_intermediates_and_preserves_retained_tables(spark):
    with ScratchScope(spark) as scope:
        intermediate_df = materialize(spark.range(3))
        retained_df = scope.keep(intermediate_df)
    assert not any(map(HadoopFileSystem(spark).exists, intermediate_df.inputFiles()))
    assert retained_df.count() == 3


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    fs = HadoopFileSystem(spark)
    path = str(tmp_path / "commit")
    fs.publish_text(path, "first")
    with pytest.raises(FileExistsError):
        fs.publish_text(path, "second")
    assert (fs.read_text(path), fs.names(str(tmp_path))) == ("first", ["commit"])


def test_metrics_are_collected_in_single_write_stage(spark):
    with shuffle_sizes(spark) as stage_shuffle_sizes:
        written_df, metrics = write_with_metrics(
            spark.range(100), rows=count("*"), last=F.max("id")
        )
    assert (metrics, stage_shuffle_sizes, written_df.count()) == (
        {"rows": 100, "last": 99},
        [0],
        100,
    )
    assert write_with_metrics(written_df.filter("id < 0").distinct(), last=F.max("id"))[
        1
    ] == {"last": None}


def test_concurrent_commits_do_not_lose_updates(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))

    def commit_increments():
        for _ in range(10):
            with commit_log.draft() as draft:
                for base_commit in iter(commit_log.latest, None):
                    metadata = {"count": base_commit.note.get("count", 0) + 1}
                    if commit_log.publish(
                        draft, Commit(base_commit.number + 1, metadata)
                    ):
                        break

    for future in run_concurrently(
        spark, **dict.fromkeys("abcdef", commit_increments)
    ).values():
        future.result()
    assert commit_log.latest() == (60, {"count": 60}) and commit_log.read(7).note == {
        "count": 7
    }
    assert not list(tmp_path.rglob(".draft*"))
