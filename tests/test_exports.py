"""Test export parsing against a character-by-character reference parser, using synthetic lines."""

import random

import pytest
from pyspark.errors import AnalysisException

from pledgecast.functions.csv_lines import BACKSLASH, DOUBLED_QUOTES, MAX_FIELDS
from pledgecast.plans.exports import scan_csv_permissive
from pledgecast.schemas import CAMPAIGN_FIELDS, EXPORT_SCHEMA
from pledgecast.sources import exports, files
from pledgecast.sources.tables import read_table, create_small_dataframe
from tests.support.compare import assert_same_rows
from tests.support.frames import settings
from tests.support.odd_tables import HEADER, make_csv_line

CSV_FRAGMENTS = [*'""",,\\\\a \t#é\x00\uffff', ',"', '",', "false"]


def generate_random_lines(count):
    rng = random.Random(0)
    return [
        "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(12))) for _ in range(count)
    ]


def reference_split_line(line, escape):
    """Split a CSV line into fields, or return None if its quoting is malformed."""
    fields, pos = [], 0
    while pos <= len(line):
        if line[pos : pos + 1] == '"':
            value, pos = "", pos + 1
            while True:
                if pos == len(line):
                    return None
                if line[pos] == escape and line[pos + 1 : pos + 2] in ('"', escape):
                    pos += 1
                elif line[pos] == '"':
                    break
                value, pos = value + line[pos], pos + 1
            pos += 1
            if line[pos : pos + 1] not in ("", ","):
                return None
        else:
            value = line[pos:].split(",")[0] or None
            pos += len(value or "")
        fields.append(None if value == "false" else value)
        pos += 1
    return fields


def make_numbered_lines_df(spark, lines):
    return create_small_dataframe(
        spark, "line_no int, line string", enumerate(lines)
    ).repartition(4)


@pytest.mark.parametrize("dialect", [BACKSLASH, DOUBLED_QUOTES])
def test_parsing_random_lines_matches_reference_parser(spark, dialect):
    lines = generate_random_lines(40_000)
    fields_by_line = {
        line_no: reference_split_line(line, dialect.escape)
        for line_no, line in enumerate(lines)
    }
    expected = [
        (line_no, *(fields + [None] * 14)[:14])
        for line_no, fields in fields_by_line.items()
        if fields and lines[line_no].strip(" ")
    ]
    assert_same_rows(
        exports.parse_lines(make_numbered_lines_df(spark, lines), dialect).collect(),
        expected,
    )


def test_auditing_random_lines_matches_reference_parser(spark):
    lines = [
        "," * (line_no % 14) + line
        for line_no, line in enumerate(generate_random_lines(5_000))
    ]
    for row in exports.audit_lines(
        make_numbered_lines_df(spark, lines), "line_no"
    ).collect():
        fields = reference_split_line(lines[row.line_no], "\\")
        if not lines[row.line_no].strip(" "):
            count_col = "n_blank"
        elif fields is None:
            count_col = "n_ill_quoted"
        else:
            count_col = (
                "n_short"
                if len(fields) < 14
                else "n_long" if len(fields) > 14 else "n_complete"
            )
        assert row[count_col] == row.n_lines == 1


def test_csv_round_trip_preserves_random_lines(spark, tmp_path):
    df = exports.add_scrubbed_line(
        make_numbered_lines_df(spark, [*generate_random_lines(20_000), None])
    )
    files.write_csv(df, str(tmp_path / "out"))
    assert_same_rows(
        files.read_csv(spark, str(tmp_path / "out"), df.schema).collect(), df.collect()
    )


def test_write_csv_fails_if_path_exists(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        files.write_csv(spark.range(1), str(tmp_path))


def test_permissive_parser_matches_spark_csv_reader(spark, sample_dir, tmp_path):
    lines_df = read_table(spark, sample_dir, "campaign_csv_lines").filter(
        f"line != '{HEADER}'"
    )
    lines_df.select("line").write.text(str(tmp_path / "export"))
    expected_df = spark.read.csv(
        str(tmp_path / "export"), EXPORT_SCHEMA, nullValue="false"
    )
    parsed_df = scan_csv_permissive(spark, sample_dir).select(*CAMPAIGN_FIELDS)
    assert_same_rows(parsed_df.collect(), expected_df.collect())


def test_permissive_parser_keeps_all_data_lines(spark):
    lines = generate_random_lines(20_000)
    parsed_df = exports.parse_permissive(make_numbered_lines_df(spark, lines))
    assert sorted(row.line_no for row in parsed_df.collect()) == [
        line_no for line_no, line in enumerate(lines) if line.strip(" ")
    ]


@pytest.mark.parametrize(
    ("parser", "descriptions"),
    [
        ("strict", ["plain"]),
        ("doubled-quotes", ['a "b", c', "plain"]),
        ("scrubbed", ["a  b , c", "plain"]),
        ("permissive", ['"a ""b""', "plain"]),
    ],
)
def test_each_parser_reads_export_files(spark, tmp_path, parser, descriptions):
    lines = [
        HEADER,
        make_csv_line(description="plain"),
        "",
        make_csv_line(description='"a ""b"", c"'),
    ]
    (tmp_path / "export.csv").write_text("\r\n".join(lines))
    df = exports.read_exports(spark, str(tmp_path), parser)
    assert df.dtypes == [(name, "string") for name in CAMPAIGN_FIELDS]
    assert sorted(row.description for row in df.collect()) == descriptions


@pytest.mark.parametrize("parser", exports.PARSERS)
def test_each_parser_reads_column_names_from_header(spark, tmp_path, parser):
    (tmp_path / "export.csv").write_text("\ufeff\ngoal,desc,extra\n5,text,false\n")
    df = exports.read_exports(spark, str(tmp_path), parser)
    expected = dict.fromkeys(CAMPAIGN_FIELDS) | {
        "goal": "5",
        "description": "text",
        "extra": None,
    }
    assert [row.asDict() for row in df.collect()] == [expected]


def test_detects_header_in_file_with_multiple_splits(spark, tmp_path):
    (tmp_path / "export.csv").write_text("goal,name\n" + "name,goal\n" * 3000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        rows = (
            exports.read_exports(spark, str(tmp_path))
            .groupBy("goal", "name")
            .count()
            .collect()
        )
    assert rows == [("name", "goal", 3000)]


def test_permissive_parser_handles_lines_exceeding_spark_max_columns(spark):
    commas = "," * (MAX_FIELDS + 5)
    lines = ["sound" + commas, 'ill,"a"b' + commas, f'quoted,"{commas}",last']
    rows = sorted(
        exports.parse_permissive(make_numbered_lines_df(spark, lines)).collect()
    )
    assert [row.project_id for row in rows] == ["sound", "ill", "quoted"]
    assert (rows[2].name, rows[2].description) == (commas, "last")


def test_rejects_unknown_parser(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown parser"):
        exports.read_exports(spark, str(tmp_path), "lucky")
