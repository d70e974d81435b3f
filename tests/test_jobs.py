"""Test jobs end to end on synthetic export and text files."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from pledgecast import cli
from pledgecast.jobs import JOBS, run_job
from pledgecast.jobs.reports import read_report
from pledgecast.jobs.training import training_predictions
from pledgecast.modeling.storage import load_classifier
from pledgecast.sources.exports import Parser
from pledgecast.sources.files import read_csv, read_parquet
from pledgecast.sources.tables import read_table, table_path
from tests.support.odd_tables import HEADER, make_csv_line

SMALL_GRID = {"reg_params": [0.01], "min_dfs": [1, 20]}


def write_lines(directory, **files):
    directory.mkdir()
    for name, lines in files.items():
        (directory / name).write_text("\n".join(lines), encoding="utf-8")
    return str(directory)


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    """Write two files with 500 valid records and four invalid lines. Games are usually funded."""
    rng = random.Random(0)
    categories = rng.choices(["The Game", "The Film"], k=400)
    valid_lines = [
        make_csv_line(
            project_id=f"p{i}",
            name=f"{category} only{i}",
            final_status=str(int(rng.random() < (0.9 if "Game" in category else 0.1))),
        )
        for i, category in enumerate(categories)
    ]
    duplicate_lines = [
        make_csv_line(project_id="copied", country=None, currency="GB")
    ] * 100
    invalid_lines = [
        make_csv_line(goal="0"),
        make_csv_line(final_status="2"),
        "p,short",
        make_csv_line(name='"open'),
    ]
    exports_dir = tmp_path_factory.mktemp("jobs") / "exports"
    return write_lines(
        exports_dir,
        first=[HEADER, *valid_lines, ""],
        second=[HEADER, *duplicate_lines, "", *invalid_lines],
    )


@pytest.fixture(scope="module")
def cleaned(spark, exports, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("cleaned"))
    run_job(spark, "clean", exports, output_dir)
    return output_dir


@pytest.fixture(scope="module")
def model(spark, cleaned, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("model"))
    run_job(spark, "train", cleaned, model_dir, **SMALL_GRID)
    return model_dir


def test_clean_job_writes_data_quality_report(spark, cleaned):
    report = read_report(spark, cleaned)
    assert (report["n_rows"], report["n_columns"], report["n_cleaned"]) == (
        503,
        14,
        500,
    )
    assert {"column": "goal", "as_read": "string", "typed": "int"} in report["schema"]
    assert [row["n_values"] for row in report["numbers"]] == [502, 502, 502]
    assert [row["count"] for row in report["communication_flags"]] == [503]
    assert [row["currency"] for row in report["currencies_without_country"]] == [
        "GB",
        None,
    ]
    assert [row["count"] for row in report["country_currency_pairs"]] == [402, 100, 1]
    assert report["preparation_hours"] == [
        {"hours_prepa": 1.0, "count": 502, "value_rank": 1}
    ]
    assert [row["final_status"] for row in report["class_balance"]] == [1, 0, 2]
    assert (
        report["n_data_lines"],
        report["n_ill_quoted"],
        report["n_blank_lines"],
    ) == (504, 1, 1)
    assert [row["line"] for row in report["some_ill_quoted_lines"]] == [
        make_csv_line(name='"open')
    ]
    assert len(report["some_typed_rows"]) == len(report["some_cleaned_rows"]) == 5
    assert report["mismatched_headers"] == []
    assert read_parquet(spark, cleaned).count() == 500


def test_long_frequency_tables_are_stored_untruncated(spark, tmp_path):
    lines = [
        make_csv_line(disable_communication=f"f{i}", final_status=str(i % 30))
        for i in range(60)
    ]
    exports = write_lines(tmp_path / "in", export=[HEADER, *lines])
    report = run_job(spark, "clean", exports, str(tmp_path / "out"))
    full_tables = {entry["title"]: entry for entry in report["whole_tables"]}
    for title, n_rows in {"communication_flags": 60, "class_balance": 30}.items():
        assert (len(report[title]), full_tables[title]["n_rows"]) == (
            full_tables[title]["n_shown"],
            n_rows,
        )
        counts = [
            row["count"]
            for row in spark.read.json(full_tables[title]["path"]).collect()
        ]
        assert (len(counts), sum(counts)) == (n_rows, 60)


def test_standard_exports_are_parsed_once(spark, exports, tmp_path, monkeypatch):
    line_counter = spark.sparkContext.accumulator(0)
    original_classify = Parser.classify
    counting_udf = F.udf(lambda line: line_counter.add(1) or line).asNondeterministic()

    def classify_and_count(parser, lines, layouts=None):
        return original_classify(
            parser, lines.withColumn("line", counting_udf("line")), layouts
        )

    monkeypatch.setattr(Parser, "classify", classify_and_count)
    run_job(spark, "clean", exports, str(tmp_path))
    assert line_counter.value == 507


def test_clean_job_maps_columns_using_each_file_header(spark, tmp_path):
    swapped_header = HEADER.replace("backers_count", "goal").replace(
        "goal", "backers_count", 1
    )
    exports = write_lines(
        tmp_path / "in",
        usual=[HEADER, make_csv_line(project_id="usual")],
        swapped=[
            f"{swapped_header},Town",
            make_csv_line(project_id="swapped", backers_count="900") + ",Lyon",
        ],
        headless=[make_csv_line(project_id="headless")],
        short=["project_id,goal", "short,5"],
    )
    report = run_job(spark, "clean", exports, str(tmp_path / "out"))
    output_df = spark.read.parquet(str(tmp_path / "out")).select(
        "project_id", "goal", "town"
    )
    assert sorted(output_df.collect()) == [
        ("headless", 1500, None),
        ("swapped", 900, "Lyon"),
        ("usual", 1500, None),
    ]
    mismatches = {
        row["file"].split("/")[-1]: (len(row["missing"]), row["unknown"])
        for row in report["mismatched_headers"]
    }
    assert mismatches == {
        "headless": (0, []),
        "short": (12, []),
        "swapped": (0, ["town"]),
    }


def test_clean_job_rerun_overwrites_output(spark, exports, tmp_path):
    run_job(spark, "clean", exports, str(tmp_path))
    run_job(spark, "clean", f"{exports}/second", str(tmp_path), parser="permissive")
    assert (
        spark.read.parquet(str(tmp_path)).count() == len(pq.read_table(tmp_path)) == 100
    )
    assert read_report(spark, str(tmp_path))["n_rows"] == 104


def test_train_job_fits_model_from_cleaned_output_only(spark, model):
    report = read_report(spark, model)
    predictions = training_predictions(
        spark, model, "project_id", "final_status"
    ).collect()
    confusion_counts = Counter(
        (row.split, row.final_status, row.prediction) for row in predictions
    )
    assert (
        report["n_rows"] == len(predictions) == 500 and len(report["candidates"]) == 2
    )
    assert report["test_f1"] > 0.8
    for cell in report["test_confusion"]:
        assert (
            cell["count"]
            == confusion_counts["test", cell["final_status"], cell["prediction"]]
        )

    duplicates = [row for row in predictions if row.project_id == "copied"]
    assert {row.split for row in duplicates} == {"fit", "validation", "test"}
    assert len({row.probability for row in duplicates}) == 1


def test_singleton_terms_are_excluded_even_when_min_df_is_one(spark, model):
    assert {
        candidate["n_terms"] for candidate in read_report(spark, model)["candidates"]
    } == {8}


def test_stop_words_job_removes_stop_words_and_does_not_overwrite_model(
    spark, cleaned, tmp_path
):
    model_dir = str(tmp_path)
    report = run_job(
        spark, "train-stop-words", cleaned, model_dir, reg_params=[0.01], min_dfs=[20]
    )
    terms = load_classifier(spark, model_dir).space.terms
    assert "game" in terms and "the" not in terms
    assert ("the",) in spark.read.parquet(f"{report['model']}/stop_words").collect()
    with pytest.raises(FileExistsError):
        run_job(spark, "train-stop-words", cleaned, model_dir)


def test_saved_model_supports_score_featurize_and_export_jobs(
    spark, cleaned, model, tmp_path
):
    for job, column in {"score": "prediction", "featurize": "features"}.items():
        run_job(spark, job, cleaned, model, str(tmp_path / job), key="project_id")
        assert (
            read_parquet(spark, str(tmp_path / job)).dropna(subset=column).count()
            == 401
        )
    run_job(spark, "export-pipeline", model, str(tmp_path / "pipeline"))
    pipeline = PipelineModel.load(str(tmp_path / "pipeline"))
    assert (
        pipeline.transform(read_parquet(spark, cleaned))
        .filter("prediction = 1")
        .count()
        > 200
    )


def test_score_job_scores_all_rows_when_no_key_is_given(
    spark, cleaned, model, tmp_path
):
    run_job(spark, "score", cleaned, model, str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).count() == 500


def test_drift_is_reported_per_feature(spark, odd_dir, tmp_path):
    training_path, live_path = (
        table_path(odd_dir, f"{name}_campaigns") for name in ("training", "live")
    )
    drifted = run_job(spark, "drift", training_path, live_path, str(tmp_path))[
        "features"
    ]
    unchanged = run_job(spark, "drift", training_path, training_path, str(tmp_path))[
        "features"
    ]
    assert [row["psi"] for row in unchanged] == [0] * 5 and all(
        row["psi"] > 0 for row in drifted
    )


def test_audit_job_counts_malformed_lines_per_file(spark, exports, tmp_path):
    report = run_job(spark, "audit", exports, str(tmp_path))
    assert tuple(report["all_files"][0].values()) == (507, 1, 2, 1, 1, 0, 502)
    audit_rows = read_parquet(spark, str(tmp_path)).collect()
    line_counts = {row.file.split("/")[-1]: row.n_lines for row in audit_rows}
    assert line_counts == {"first": 401, "second": 106}


def test_scrub_job_fails_if_output_exists(spark, tmp_path):
    exports = write_lines(tmp_path / "in", export=['a,""b""'])
    output_dir = str(tmp_path / "out")
    run_job(spark, "scrub", exports, output_dir)
    assert read_csv(spark, output_dir, "line string, new string").collect() == [
        ('a,""b""', "a, b ")
    ]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run_job(spark, "scrub", exports, output_dir)


def test_quarantine_job_preserves_all_raw_columns(spark, odd_dir, tmp_path):
    report = run_job(
        spark, "quarantine", table_path(odd_dir, "raw_campaigns"), str(tmp_path)
    )
    quarantine_df = read_parquet(spark, str(tmp_path))
    assert quarantine_df.columns == [
        *read_table(spark, odd_dir, "raw_campaigns").columns,
        "reason",
    ]
    assert quarantine_df.count() == sum(row["count"] for row in report["reasons"]) > 0


def test_snapshot_after_upserts_has_one_row_per_campaign(spark, odd_dir, tmp_path):
    table_dir = str(tmp_path / "table")
    snapshot_dir = str(tmp_path / "snapshot")
    for _ in range(2):
        run_job(spark, "upsert", table_path(odd_dir, "raw_campaigns"), table_dir)
    run_job(spark, "snapshot", table_dir, snapshot_dir)
    counts_by_project = Counter(
        row.project_id for row in read_parquet(spark, snapshot_dir).collect()
    )
    assert set(counts_by_project.values()) == {1}
    with pytest.raises(AnalysisException):
        read_parquet(spark, table_dir)


def test_evaluate_job_covers_every_model_with_valid_scores(spark, odd_dir, tmp_path):
    run_job(spark, "evaluate", table_path(odd_dir, "score_log"), str(tmp_path))
    model_metrics = read_parquet(spark, str(tmp_path)).collect()
    assert sorted(row.model_id for row in model_metrics) == [0, 1, 2, 7, 8]


@pytest.mark.usefixtures("as_if_large")
def test_word_ranking_is_sorted_across_part_files(spark, tmp_path):
    input_dir = write_lines(
        tmp_path / "texts", page=[f"W{i % 70} w{i % 7}" for i in range(200)]
    )
    run_job(spark, "word-ranking", input_dir, str(tmp_path / "out"), lower=True)
    part_files = sorted((tmp_path / "out").glob("*.parquet"))
    ranks = [
        row.word_rank
        for path in part_files
        for row in spark.read.parquet(str(path)).collect()
    ]
    assert len(part_files) > 1 and ranks == list(range(1, 71))


@pytest.mark.usefixtures("spark")
def test_cli_runs_job_and_prints_report(tmp_path, capsys):
    input_dir = write_lines(
        tmp_path / "texts", one=["The cat", "", "the end"], two=["THE cat"]
    )
    cli.main(["word-count", input_dir, "--lower", "--top", "2"])
    stdout_rows = [
        line.split() for line in capsys.readouterr().out.strip().splitlines()
    ]
    assert stdout_rows[1:] == [
        ["word", "count", "word_rank"],
        ["the", "3", "1"],
        ["cat", "2", "2"],
    ]


def test_cli_exposes_all_jobs_and_their_options():
    parser = cli.build_parser()
    assert all(name in parser.format_help() for name in JOBS)
    args = parser.parse_args(
        ["train", "in", "out", "--min-dfs", "2", "3", "--seed", "7"]
    )
    assert (args.campaigns, args.min_dfs, args.seed) == ("in", [2, 3], 7)


def test_rejects_unknown_job(spark):
    with pytest.raises(ValueError, match="unknown job"):
        run_job(spark, "guess")
