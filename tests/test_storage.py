"""Tests for versioned outputs, file readers and the shared checkpoint directory."""

import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from pledgecast import workspace
from pledgecast.jobs import run_job
from pledgecast.operators.lookup import BROADCAST_SETTING
from pledgecast.sources import files, folders, outputs
from pledgecast.sources.stored_tables import IncrementalTable, KeyedTable
from tests.support.frames import get_query_plan, settings


def ids(df):
    return sorted(row.id for row in df.collect())


def simulate_interrupted_write(spark, path):
    with pytest.raises(InterruptedError), outputs.replacing(spark, path) as run:
        outputs.write_rows(spark.range(90, 92), run)
        raise InterruptedError


def assert_every_reader_gets(spark, path, expected):
    assert Path(path, "_SUCCESS").exists()
    assert ids(files.read_parquet(spark, path)) == expected
    assert ids(spark.read.parquet(path)) == expected
    assert ids(spark.read.parquet(f"{path}/*.parquet")) == expected
    assert sorted(pq.read_table(path)["id"].to_pylist()) == expected
    assert sorted(duckdb.read_parquet(f"{path}/**/*.parquet").fetchall()) == list(
        zip(expected)
    )


def get_superseded_paths(spark, path):
    return [
        entry["path"] for entry in run_job(spark, "superseded", str(path))["superseded"]
    ]


def add_up(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def newest(rows):
    return (
        rows.groupBy("id")
        .agg(F.max_by(F.struct("*"), "age").alias("row"))
        .select("row.*")
    )


def test_all_readers_see_latest_committed_run(spark, tmp_path):
    path = str(tmp_path / "out")
    outputs.replace_parquet(spark.range(5), path)
    outputs.replace_parquet(spark.range(2), path)
    simulate_interrupted_write(spark, path)
    assert (
        ids(spark.read.parquet(path)) == ids(files.read_parquet(spark, path)) == [0, 1]
    )
    assert sorted(pq.read_table(path)["id"].to_pylist()) == [0, 1]
    outputs.replace_parquet(files.read_parquet(spark, path).filter("id > 0"), path)
    assert_every_reader_gets(spark, path, [1])
    outputs.replace_parquet(spark.range(0), path)
    assert_every_reader_gets(spark, path, [])


@pytest.mark.parametrize("n_moves", [2, 6])
def test_partially_published_run_is_read_in_full(spark, tmp_path, monkeypatch, n_moves):
    path = str(tmp_path)
    original_move = folders.move
    allowed_moves = iter(range(n_moves))

    def move_until_interrupted(spark, targets):
        for source, target in targets.items():
            if next(allowed_moves, None) is None:
                raise InterruptedError
            original_move(spark, {source: target})

    outputs.replace_parquet(spark.range(0, 4, 1, 4), path)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(folders, "move", move_until_interrupted)
        outputs.replace_parquet(spark.range(4, 8, 1, 4), path)
    assert ids(files.read_parquet(spark, path)) == [4, 5, 6, 7]
    assert not (tmp_path / "_SUCCESS").exists()
    outputs.replace_parquet(spark.range(8, 9), path)
    assert_every_reader_gets(spark, path, [8])


def test_read_fails_when_only_uncommitted_output_exists(spark, tmp_path):
    simulate_interrupted_write(spark, str(tmp_path))
    with pytest.raises(AnalysisException):
        files.read_parquet(spark, str(tmp_path))


def test_files_from_other_writers_are_not_overwritten(spark, tmp_path):
    unmanaged_dir = str(tmp_path / "plain")
    mixed_dir = str(tmp_path / "mixed")
    outputs.replace_parquet(spark.range(0), mixed_dir)
    for path in (unmanaged_dir, mixed_dir):
        spark.range(3).write.mode("append").parquet(path)
        with pytest.raises(FileExistsError):
            outputs.replace_parquet(spark.range(1), path)
        assert ids(spark.read.parquet(path)) == [0, 1, 2]


def test_replaced_and_aborted_runs_are_retained_and_listed(spark, tmp_path):
    path = f"{tmp_path}/"
    outputs.replace_parquet(spark.range(1), path)
    simulate_interrupted_write(spark, path)
    assert get_superseded_paths(spark, path) == []
    outputs.replace_parquet(spark.range(2), path)
    run_dirs = get_superseded_paths(spark, path)
    assert [ids(spark.read.parquet(f"{run_dir}/rows")) for run_dir in run_dirs] == [
        [0],
        [90, 91],
    ]


def test_batches_are_merged_and_compacted(spark, tmp_path):
    table = IncrementalTable(str(tmp_path), "sums", add_up, max_peers=2)
    for size in range(1, 7):
        table.apply(spark.range(size).withColumn("n", F.lit(1)))
        assert dict(table.read(spark).collect()) == {
            key: size - key for key in range(size)
        }
        assert len(table.version(spark).parts) <= 3
    assert len(get_superseded_paths(spark, tmp_path)) == 4


def test_long_history_is_compacted_and_read_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    table = IncrementalTable(str(tmp_path), "rows", max_peers=2)
    exists = folders.exists
    calls = []
    for row_id in range(28):
        table.apply(spark.range(row_id, row_id + 1, 1, 1))
    monkeypatch.setattr(folders, "child_names", None)
    monkeypatch.setattr(
        folders, "exists", lambda *args: calls.append(args) or exists(*args)
    )
    assert [part.level for part in table.version(spark).parts] == [3, 0]
    assert len(calls) <= 11
    table.apply(spark.range(28, 29))
    assert ids(table.read(spark)) == list(range(29))


def test_apply_is_idempotent_per_batch_id(spark, tmp_path):
    table = IncrementalTable(str(tmp_path), "rows")
    with pytest.raises(FileNotFoundError):
        table.read(spark)
    applied = [
        table.apply(spark.range(batch, batch + 1), batch) for batch in (0, 1, 1, 0, 2)
    ]
    assert applied == [True, True, False, False, True]
    assert ids(table.read(spark)) == [0, 1, 2]
    with pytest.raises(ValueError, match="lacks the batches"):
        table.apply(spark.range(1), 4)


def test_small_upsert_does_not_rewrite_or_shuffle_base(spark, tmp_path):
    table = KeyedTable(str(tmp_path), "ages", "id", newest)
    for batch_df, age in (
        (spark.range(100), 1),
        (spark.range(3), 2),
        (spark.range(2, 5), 0),
    ):
        table.apply(batch_df.withColumn("age", F.lit(age)))
    assert dict(table.read(spark).collect()) == {
        key: 1 + (key < 3) for key in range(100)
    }
    assert "partitioning" not in get_query_plan(table.read(spark))
    assert len(get_superseded_paths(spark, tmp_path)) == 1


@pytest.mark.usefixtures("as_if_large")
def test_overlay_compaction_preserves_new_column(spark, tmp_path):
    table = KeyedTable(str(tmp_path), "ages", "id", newest)
    table.apply(spark.range(3).withColumn("age", F.lit(1)))
    table.apply(
        spark.range(1).withColumns({"age": F.lit(2), "category": F.lit("games")})
    )
    rows_before = table.read(spark).collect()
    assert sorted(rows_before) == [(0, 2, "games"), (1, 1, None), (2, 1, None)]
    table.apply(spark.range(50).withColumn("age", F.lit(0)))
    assert "Join" not in get_query_plan(table.read(spark))
    assert sorted(table.read(spark).filter("id < 3").collect()) == sorted(rows_before)


def test_large_upsert_compacts_without_merging_unchanged_rows(spark, tmp_path):
    def merge_spy(rows):
        merged_ids.extend(ids(rows))
        return newest(rows)

    table = KeyedTable(str(tmp_path), "ages", "id", merge_spy)
    merged_ids = []
    with settings(spark, {BROADCAST_SETTING: "3000"}):
        for df, age in (
            (spark.range(2000), 1),
            (spark.range(10), 3),
            (spark.range(5, 200), 2),
        ):
            table.apply(df.withColumn("age", F.lit(age)))
    assert dict(table.read(spark).collect()) == {
        k: 1 + (k < 200) + (k < 10) for k in range(2000)
    }
    assert "Join" not in get_query_plan(table.read(spark))
    assert set(merged_ids) == set(range(200))


def test_read_parquet_supports_directories_and_globs(spark, tmp_path):
    for name, value in {
        "a1.parquet": 1,
        "a2.parquet": 2,
        "b.parquet": 3,
        "000001_0": 4,
    }.items():
        pq.write_table(pa.table({"id": [value]}), tmp_path / name)
    assert ids(files.read_parquet(spark, str(tmp_path))) == [1, 2, 3, 4]
    assert ids(files.read_parquet(spark, f"{tmp_path}/*.parquet")) == [1, 2, 3]
    assert ids(files.read_parquet(spark, f"{tmp_path}/a*")) == [1, 2]


def test_read_lines_preserves_blank_lines_and_whitespace(spark, tmp_path):
    (tmp_path / "page.txt").write_bytes("a\r\n\n é \nlast".encode())
    lines = files.read_lines(spark, str(tmp_path))
    assert sorted(row.line for row in lines.collect()) == ["", " é ", "a", "last"]


def test_only_inputs_with_few_splits_are_repartitioned(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    assert "Exchange" not in get_query_plan(
        files.spread(spark.range(10, numPartitions=cores + 1))
    )

    path = tmp_path / "one-row-group.parquet"
    pq.write_table(pa.table({"id": range(100_000)}), path)
    with settings(spark, {"spark.sql.files.openCostInBytes": str(cores)}):
        repartitioned_df = files.spread(spark.read.parquet(str(path)))
        assert (
            repartitioned_df.select(F.spark_partition_id()).distinct().count() == cores
        )


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(workspace.CHECKPOINT_SETTING))
    paths_before = set(checkpoint_dir.glob("*/rdd-*"))
    assert ids(workspace.materialize(spark.range(2))) == [0, 1]
    assert set(checkpoint_dir.glob("*/rdd-*")) > paths_before
    assert Path(workspace.new_temp_path(spark, "model")).parent == checkpoint_dir


def test_scratch_table_is_cleaned_up_on_error(spark):
    checkpoint_dir = Path(workspace.ensure_checkpoint_dir(spark))
    paths_before = set(checkpoint_dir.iterdir())
    with pytest.raises(ZeroDivisionError), workspace.scratch_table(
        spark.range(2)
    ) as scratch_df:
        assert (
            ids(scratch_df) == [0, 1] and set(checkpoint_dir.iterdir()) > paths_before
        )
        raise ZeroDivisionError
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_temp_dir_is_removed_on_process_exit():
    script = "from pledgecast import workspace; print(workspace._local_folder('local'))"
    root = Path(workspace.__file__).parents[1]
    temp_dir = subprocess.check_output(
        [sys.executable, "-c", script], cwd=root, text=True
    ).strip()
    assert "pledgecast-" in temp_dir and not Path(temp_dir).exists()
