"""Tests for anomaly detection on connection log files."""

import pytest

from statloom.models import anomaly
from statloom.plans import connections
from statloom.sources.outputs import current
from statloom.streaming.anomalies import AnomalyScores

LOGS_CSV = """log_id,features
0,"['web', 'tcp', 4, 2]"
1,"['web', 'tcp', 5, 2]"
2,"['web', 'tcp', 5, 2]"
3,"['mail', 'udp', 1, 2]"
4,"['web', 'tcp', 4, 2]"
5,"['web', 'tcp', '?', 2]"
"""


def test_reports_anomalous_connection_with_feature_vector(spark, tmp_path):
    logs_path = tmp_path / "logs.csv"
    output_path = str(tmp_path / "anomalies")
    logs_path.write_text(LOGS_CSV)
    scored_df = connections.detect_anomalies(
        spark,
        str(logs_path),
        output_path,
        scaled_positions=[0],
        k=2,
        threshold=0.9,
        numbers=["seconds", "hosts"],
    )
    expected = [
        (log_id, 1, 1, True) if log_id == 3 else (log_id, 4, 0, False)
        for log_id in range(5)
    ]
    assert sorted(scored_df.drop("cluster_no").collect()) == expected
    (anomaly,) = spark.read.parquet(current(spark, output_path)).collect()
    assert anomaly["vector"] == pytest.approx([0, 1, 0, 1, -1.7040, 2], abs=1e-4)


def test_load_train_and_stream_scoring_with_fourteen_numeric_features(
    spark, frame, tmp_path
):
    def format_features(value, count=14):
        return str(["web", "tcp", *[value] * count])

    texts = [
        format_features(1),
        format_features(2),
        format_features(1),
        format_features(90),
        format_features(1, count=8),
    ]
    (tmp_path / "logs.csv").write_text(
        "log_id,features\n"
        + "".join(f'{log_id},"{text}"\n' for log_id, text in enumerate(texts))
    )
    logs_path, output_path, model_path, table_path, input_dir = (
        str(tmp_path / name) for name in ("logs.csv", "out", "model", "table", "inbox")
    )
    names = [f"measure_{i}" for i in range(14)]
    connections.detect_anomalies(
        spark,
        logs_path,
        output_path,
        [11, 12, 13],
        k=2,
        numbers=names,
        model_path=model_path,
        table_path=table_path,
    )
    assert (
        spark.read.parquet(f"{current(spark, table_path)}/status=invalid").first()[
            "raw_features"
        ]
        == texts[-1]
    )

    frame(
        [(10, format_features(2)), (11, format_features(80)), (12, texts[-1])],
        connections.LOG_SCHEMA,
    ).write.parquet(input_dir)
    scored_df = AnomalyScores(spark, str(tmp_path / "stream"), model_path).catch_up(
        input_dir
    )
    assert sorted(scored_df.drop("cluster_no").collect()) == [
        (10, 3, 0, False),
        (11, 1, 1, True),
    ]


def test_rejects_too_many_categories(spark, monkeypatch):
    monkeypatch.setattr(anomaly, "MAX_CATEGORIES", 3)
    logs = spark.range(4).selectExpr(
        "id AS log_id", "string(id) AS service", "'tcp' AS protocol", "1D AS seconds"
    )
    with pytest.raises(ValueError, match="more than 3 values"):
        connections.fit_model(logs)
