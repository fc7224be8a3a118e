import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.comparing import collect_sorted_rows
from tillcast.session import default_settings
from tillcast.sources import stored_tables
from tillcast.sources.scratch import materialize, scratch_released, shared_folder
from tillcast.sources.stored_tables import AppendTable, KeyedTable
from tillcast.sources.tables import create_report_table
from tillcast.sources.versions import VersionedFolders

SCHEMA = "key int, value string"


@pytest.fixture
def rows(spark):
    return lambda *values: create_report_table(spark, values, SCHEMA)


def test_incomplete_version_is_not_read_or_reused(spark, tmp_path):
    versions = VersionedFolders(spark, str(tmp_path))
    with versions.create("first"):
        pass
    with pytest.raises(OSError), versions.create("second"):
        raise OSError("disk full")
    assert versions.latest().number == 1
    assert not versions.has("second")
    with versions.create("second") as retried:
        assert retried.number == 3
    assert [version.tag for version in versions.complete()] == ["first", "second"]


def test_rejects_tag_with_path_separator(spark, tmp_path):
    with pytest.raises(ValueError, match="only letters"):
        with VersionedFolders(spark, str(tmp_path)).create("2015/11"):
            pass
    assert list(tmp_path.iterdir()) == []


def test_append_is_idempotent_per_tag(spark, tmp_path, rows):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    for tag in ("one", "two", "one"):
        table.append(rows((1, tag)), tag)
    assert collect_sorted_rows(table.read()) == [(1, "one"), (1, "two")]


def test_upsert_keeps_latest_row_per_key(
    spark, either_size, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(stored_tables, "SNAPSHOT_INTERVAL", 3)
    monkeypatch.setattr(stored_tables, "BUCKETS", 1)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    expected = {}
    for step, keys in enumerate([(1, 2, 3), (2, 4), (2, 3), (5,), (), (1, 5)]):
        changes = dict.fromkeys(keys, f"step {step}")
        table.upsert(rows(*changes.items()), f"step-{step}")
        table.upsert(rows((1, "replayed")), "step-0")
        expected |= changes
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert not any("version-000001" in file for file in table.read().inputFiles())


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    source_records = spark.range(2).selectExpr("id AS record_id", "1 AS key")
    table.upsert(rows((1, "old")))
    with pytest.raises(Exception, match="executor lost"):
        failing_records = source_records.selectExpr(
            "bigint(raise_error('executor lost')) AS record_id", "key"
        )
        table.upsert(rows((1, "new")), records=failing_records)
    assert collect_sorted_rows(table.read()) == [(1, "old")]
    assert table.unmerged(source_records.union(source_records)).count() == 2
    table.upsert(rows((1, "new")), records=source_records)
    assert table.unmerged(source_records).count() == 0


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    materialized = materialize(rows((1, "a")))
    assert collect_sorted_rows(materialized) == [(1, "a")]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized.inputFiles()
    )


def test_cleanup_deletes_only_scratch_tables_created_in_context(spark, rows, tmp_path):
    existing_df = materialize(rows((1, "a")))
    with scratch_released(spark):
        scratch_df = materialize(existing_df)
        persistent_df = materialize(existing_df, str(tmp_path / "kept"))
        paths = [
            Path(df.inputFiles()[0].removeprefix("file:"))
            for df in (existing_df, scratch_df, persistent_df)
        ]
    assert [path.exists() for path in paths] == [True, False, True]


def test_default_settings_persist_until_last_context_exits(spark):
    first, second = (
        default_settings(spark, {"tillcast.trial": "on"}) for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("tillcast.trial") == "on"
    assert spark.conf.get("tillcast.trial", None) is None


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_local_mode_temp_dir_is_removed_at_exit():
    script = """
from pathlib import Path
from unittest.mock import Mock
from tillcast.sources.scratch import shared_folder

context = Mock(master="local[2]", getCheckpointDir=lambda: None)
folder = shared_folder(Mock(sparkContext=context, conf={}))
Path(folder, "table").touch()
print(folder)
"""
    repo_root = Path(__file__).parents[1]
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], cwd=repo_root, text=True
    )
    assert "tillcast-" in stdout and not Path(stdout.strip()).exists()
