from pathlib import Path
from types import SimpleNamespace

import pytest

from rentlens import schemas
from rentlens.session import configured
from rentlens.sources import files
from rentlens.sources.scratch import materialize, scratch_folder, scratch_scope
from rentlens.sources.small import collect_at_most
from rentlens.sources.tables import KeyedTable, Table, read_table
from tests.support import Stopped, assert_same_rows, create_df, rows_moved

ID_SCHEMA = schemas.struct(id=schemas.LONG)


def test_read_returns_latest_replacement_and_subsequent_appends(spark, tmp_path):
    table = Table(spark, str(tmp_path), ID_SCHEMA)
    assert table.read().isEmpty()
    table.append(spark.range(100, 101), "old")
    table.replace(spark.range(2))
    for _ in range(2):
        table.append(spark.range(5, 6), "once-only")
    assert_same_rows(read_table(spark, str(tmp_path), ID_SCHEMA), [(0,), (1,), (5,)])
    assert [commit.label for commit in table.superseded()] == ["old"]


@pytest.mark.parametrize("names", [[], ["one"], ["a b", "año", "line\nfeed", "x,y"]])
def test_glob_paths_are_sorted_and_preserve_special_characters(spark, tmp_path, names):
    for name in names:
        (tmp_path / name).mkdir()
    assert files.glob_paths(spark, f"{tmp_path}/*") == [
        f"file:{tmp_path}/{name}" for name in names
    ]
    assert files.glob_paths(spark, f"{tmp_path}/missing") == []


def test_uncommitted_write_is_invisible_and_readers_keep_their_snapshot(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path))
    first_version_df = table.replace(spark.range(1))
    with pytest.raises(Stopped), table.transaction() as commit:
        spark.range(9).write.parquet(commit.path)
        raise Stopped
    assert table.read().count() == 1
    table.replace(spark.range(2))
    assert (first_version_df.count(), table.read().count()) == (1, 2)


def test_expire_deletes_own_superseded_commits_and_only_reports_others(spark, tmp_path):
    Table(spark, str(tmp_path)).replace(spark.range(1), "earlier run")
    table = Table(spark, str(tmp_path))
    for label in "abc":
        table.replace(spark.range(2), label)
    assert table.expire(keep=1) == [table.commits()[0].path]
    assert table.labels() == {"earlier run", "b", "c"}
    table.expire()
    assert len(list(tmp_path.iterdir())) == 2 and table.read().count() == 2


def test_reading_unpublished_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing has been published"):
        Table(spark, str(tmp_path)).read()


def test_upserts_keep_latest_row_per_key_across_compactions(spark, tmp_path):
    schema = schemas.struct(key=schemas.TEXT, value=schemas.INT)
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], fold_after=2)
    expected = {}
    for value, keys in enumerate([["a", None], ["b"], [None], ["a", "c"], []]):
        table.upsert(
            create_df(spark, [{"key": k, "value": value} for k in keys], schema),
            f"n{value}",
        )
        expected |= dict.fromkeys(keys, value)
        assert_same_rows(table.read(), expected.items())
        assert len(table.log.current()) <= 2


def test_compaction_skips_large_base_until_deltas_reach_comparable_size(
    spark, tmp_path
):
    def upsert(start: int, count: int) -> None:
        table.upsert(
            spark.range(start, start + count, 1, 1).selectExpr("xxhash64(id) AS id"),
            "x",
        )

    table = KeyedTable(spark, str(tmp_path), ID_SCHEMA, ["id"], fold_after=3)
    upsert(0, 20_000)
    base_commit = table.log.last()
    with rows_moved(spark) as get_rows_moved:
        for offset in range(8):
            upsert(20_000 + offset, 2)
            assert (
                table.log.current()[0] == base_commit and len(table.log.current()) <= 3
            )
    assert get_rows_moved() < 200 and table.read().count() == 20_009

    table.log.expire()
    assert len(list(tmp_path.iterdir())) == len(table.log.current())
    for count in (30_000, 1, 1):
        upsert(0, count)
    assert base_commit not in table.log.current() and table.read().count() == 30_000


def test_scratch_scope_cleans_up_own_dirs_even_on_failure(spark):
    unscoped_dir = scratch_folder(spark, "test")
    with pytest.raises(Stopped), scratch_scope():
        with scratch_scope():
            inner_dir = scratch_folder(spark, "test")
        (outer_file,) = materialize(spark.range(1).coalesce(1)).inputFiles()
        assert files.exists(spark, outer_file) and not files.exists(spark, inner_dir)
        raise Stopped
    assert files.exists(spark, unscoped_dir) and not files.exists(spark, outer_file)


def test_scratch_files_are_written_under_session_checkpoint_dir(spark):
    (file_uri,) = materialize(spark.range(1).coalesce(1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(file_uri.removeprefix("file:")).is_relative_to(
        checkpoint_dir.removeprefix("file:")
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "test")


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "rules")) == 3
    with pytest.raises(ValueError, match="rules: more than 3"):
        collect_at_most(spark.range(4), 3, "rules")


def test_temporary_settings_are_restored(spark):
    settings = {"spark.sql.shuffle.partitions": 3, "spark.sql.files.minPartitionNum": 2}
    with configured(spark, settings):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
