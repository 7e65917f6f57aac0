"""Tests for source readers, versioned outputs, and the scratch directory."""

from datetime import date
from pathlib import Path
from urllib.parse import quote, urlparse

import pytest
from pyspark.ml.classification import LogisticRegression

from statloom import cli, scratch
from statloom.models.examples import with_vectors
from statloom.plans import connections, experiment, properties, weather
from statloom.session import clone_session
from statloom.sources.delimited import read_delimited
from statloom.sources.documents import read_pages
from statloom.sources.outputs import current, publish, publish_csv, publish_table
from tests.comparing import assert_same_rows
from tests.odd_rows import EDGE_CASE_TEXTS


def test_csv_round_trips_edge_case_text(frame, tmp_path):
    rows = list(enumerate([*EDGE_CASE_TEXTS, None]))
    result_df = publish_csv(frame(rows, "id int, text string"), str(tmp_path))
    assert_same_rows(result_df, [(row_id, text or None) for row_id, text in rows])


def test_rerun_replaces_output_but_interrupted_run_does_not(spark, tmp_path):
    output_path = str(tmp_path)
    (tmp_path / "unrelated.txt").write_text("kept")
    with pytest.raises(FileNotFoundError):
        current(spark, output_path)
    publish_table(spark.range(3), output_path)
    publish_table(spark.range(5), output_path)

    def write_then_interrupt(version_dir):
        spark.range(1).write.parquet(version_dir)
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        publish(spark, output_path, write_then_interrupt)
    assert spark.read.parquet(current(spark, output_path)).count() == 5
    assert (
        publish_table(spark.range(7), output_path).count()
        == spark.read.parquet(current(spark, output_path)).count()
        == 7
    )
    assert set(tmp_path.iterdir()) == {
        tmp_path / "unrelated.txt",
        Path(current(spark, output_path)),
    }


def test_version_from_another_process_is_superseded_but_not_deleted(spark, tmp_path):
    (tmp_path / "v000001.earlier").mkdir()
    (tmp_path / "v000001.earlier" / "_COMPLETE").touch()
    publish_table(spark.range(3), str(tmp_path))
    assert (
        spark.read.parquet(current(spark, str(tmp_path))).count() == 3
        and (tmp_path / "v000001.earlier").exists()
    )


def test_large_file_is_split_and_unclosed_quote_affects_only_one_row(spark, tmp_path):
    lines = [f"S{i},2015-01-02,1,2,3,4.5\n" for i in range(1000)]
    # Deliberately malformed input: the quote is never closed.
    (tmp_path / "in.csv").write_text("".join([lines[0], '"', *lines[1:]]))
    small_split_session = clone_session(
        spark, {"spark.sql.files.maxPartitionBytes": "4k"}
    )
    assert (
        read_delimited(
            small_split_session, str(tmp_path / "in.csv"), None
        ).rdd.getNumPartitions()
        > 5
    )
    readings_df = weather.load_readings(
        small_split_session, str(tmp_path / "in.csv"), str(tmp_path / "out")
    )
    assert_same_rows(
        readings_df.groupBy("status").count(), [("ok", 999), ("no_tmax", 1)]
    )


@pytest.mark.parametrize("line_breaks", [False, True])
def test_read_delimited_resolves_columns_by_name_and_rejects_mismatched_headers(
    spark, tmp_path, line_breaks
):
    def read_rows(name):
        return read_delimited(
            spark,
            str(tmp_path / name),
            "id int, early int, late int",
            line_breaks=line_breaks,
        ).collect()

    files = {
        "a1": "LATE,note,id,early\n3,x,1,2\n",
        "a2": "early,note,id,late\n2,x,1,3\n",
        "b": ",late,early\n1,3,2\n",
    }
    for name, content in (files | {"c": "id,early\n1,2\n"}).items():
        (tmp_path / name).write_text(content)
    assert [read_rows(name) for name in files] == [[(1, 2, 3)]] * 3
    with pytest.raises(ValueError, match="lacks late"):
        read_rows("c")
    with pytest.raises(Exception, match="header does not conform"):
        read_rows("a*")


def test_property_report_is_loaded_with_prices(spark, tmp_path):
    header = ",".join(field.split()[0] for field in properties.REPORT_SCHEMA.split(","))
    (tmp_path / "in.csv").write_text(
        f'{header}\n7,LAND,,Elm ,V6A,"lot 1,\n""east""",1500000,500000,3,,1999\n'
    )
    assert properties.load_report(
        spark, str(tmp_path / "in.csv"), str(tmp_path / "out")
    ).collect() == [
        (
            7,
            "LAND",
            None,
            "Elm ",
            "V6A",
            'lot 1,\n"east"',
            1_500_000,
            500_000,
            3,
            None,
            1999,
            2_000_000,
            None,
            2.0,
        )
    ]


def test_discard_deletes_only_owned_scratch_tables(spark, tmp_path):
    scratch_df = scratch.materialize(spark.range(3))
    published_df = publish_table(spark.range(3), str(tmp_path))
    path = Path(urlparse(scratch_df.inputFiles()[0]).path)
    assert path.is_relative_to(urlparse(scratch.get_scratch_root(spark)).path)
    scratch.discard(scratch_df, published_df)
    assert not path.exists() and published_df.count() == 3


def test_materialize_with_count_does_not_break_spark_ml(spark):
    df, count = scratch.materialize_with_count(
        spark.range(10).selectExpr("array(double(id)) AS features", "id % 2 AS label")
    )
    assert (
        len(
            LogisticRegression(maxIter=1)
            .fit(with_vectors(df))
            .transform(with_vectors(df))
            .collect()
        )
        == count
    )


def test_readings_are_loaded_or_quarantined(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "S,2015-01-02,1,2,-999.9,4.5\n,2015-01-02,1,2,3,4\nS,2015-01-02,NaN,2,3,4\nS,2015-01-02,1,2,3,warm\n"
    )
    for _ in range(2):
        readings_df = weather.load_readings(
            spark, str(tmp_path / "in.csv"), str(tmp_path / "out")
        )
    assert_same_rows(
        readings_df.select("status"), zip(["ok", "no_key", "no_position", "no_tmax"])
    )
    out_dir = current(spark, str(tmp_path / "out"))
    assert spark.read.parquet(f"{out_dir}/status=ok").collect() == [
        ("S", date(2015, 1, 2), 1, 2, -999.9, 4.5, None)
    ]
    assert (
        spark.read.parquet(f"{out_dir}/status=no_tmax").first()["unparsed"].strip()
        == "S,2015-01-02,1,2,3,warm"
    )


def test_malformed_records_preserve_raw_text(spark, tmp_path):
    # Synthetic data: the second record in each file is deliberately truncated.
    (tmp_path / "log.json").write_text(
        '{"search_ui": "A", "search_count": 2}\n{"search_ui": "A", "sea\n'
    )
    (tmp_path / "logs.csv").write_text(
        "log_id,features\n1,\"['a', 'b', 1, 2, 3, 4, 5, 6, 7, '8']\"\n2,\"['a', 'b\"\n"
    )
    experiment.load_search_log(
        spark, str(tmp_path / "log.json"), str(tmp_path / "searches")
    )
    out_dir = current(spark, str(tmp_path / "searches"))
    searches_df = spark.read.parquet(out_dir).select(
        "status", "search_count", "json_line"
    )
    assert_same_rows(
        searches_df, [("ok", 2, None), ("malformed", None, '{"search_ui": "A", "sea')]
    )
    logs_df = connections.load_logs(
        spark, str(tmp_path / "logs.csv"), str(tmp_path / "logs")
    )
    assert_same_rows(
        logs_df,
        [
            (1, True, "a", "b", [1, 2, 3, 4, 5, 6, 7, 8], None),
            (2, False, None, None, None, "['a', 'b"),
        ],
    )


def test_read_pages_decodes_url_from_filename(spark, tmp_path):
    url = "http://school.example/a b+c%20.html?x=1"
    (tmp_path / quote(url, safe="")).write_text("<p>\nhello")
    assert read_pages(spark, str(tmp_path)).select("url", "html").collect() == [
        (url, "<p>\nhello")
    ]


def test_cli_runs_queries_and_parses_typed_options(spark, odd_dir, tmp_path, capsys):
    cli.main(["query", "property_top_build_years", odd_dir, "--output", str(tmp_path)])
    assert "n_properties" in capsys.readouterr().out
    assert spark.read.parquet(current(spark, str(tmp_path))).count() == 20
    cli.main(["sql", odd_dir, "SELECT count(*) * 1000 FROM {nation}", "nation"])
    assert "25000" in capsys.readouterr().out
    options = cli.build_parser().parse_args(
        "detect-anomalies in out --scaled-positions 1 2 --threshold 0.9".split()
    )
    assert (options.scaled_positions, options.k, options.threshold) == ([1, 2], 8, 0.9)
    options = cli.build_parser().parse_args(
        "predict-populations in --trees 7 --line-breaks".split()
    )
    assert (options.trees, options.depth, options.line_breaks) == (7, 30, True)
