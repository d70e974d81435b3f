"""Test the corpus pipeline per stage and end to end."""

from pathlib import Path

import pytest

import corpus_pipeline
from pledgecast.workspace import ensure_checkpoint_dir


@pytest.fixture
def run_and_keep(spark, tmp_path, monkeypatch):
    """Return a function that runs the pipeline and captures each stage's output."""

    def run(corpus_dir):
        stage_inputs = []

        def wrap_stage(name, stage):
            def capture_and_run(spark, docs, sf_dir):
                docs.write.parquet(str(tmp_path / name))
                stage_inputs.append(spark.read.parquet(str(tmp_path / name)))
                return stage(spark, docs, sf_dir)

            return name, capture_and_run

        stages = [wrap_stage(*stage) for stage in corpus_pipeline.STAGES]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        original_conf = spark.conf.getAll
        packed_df = corpus_pipeline.run(spark, corpus_dir)
        assert spark.conf.getAll == original_conf
        assert not list(Path(ensure_checkpoint_dir(spark)).glob("scratch-*"))
        return [*stage_inputs[1:], packed_df]

    return run


def test_cli_writes_densely_packed_sequences(spark, tiny_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda _: spark)
    monkeypatch.setattr("sys.argv", ["corpus_pipeline.py", tiny_dir, str(tmp_path)])
    corpus_pipeline.main()
    lengths = [len(row.ids) / 4 for row in spark.read.parquet(str(tmp_path)).collect()]
    assert max(lengths) == 4096 and sum(lengths) > 0.95 * 4096 * len(lengths)
