"""Test that streaming jobs match batch results across incremental loads, restarts and batch replays."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from statloom.plans import connections, faculty
from statloom.scratch import get_scratch_root
from statloom.sources.outputs import publish_pipeline
from statloom.sources.tables import read_table
from statloom.streaming import results_sql
from statloom.streaming.aggregates import DailySearchMeans, PeriodChanges
from statloom.streaming.anomalies import AnomalyScores
from statloom.streaming.latest import CurrentProfiles, DailyMaxima
from statloom.streaming.listings import ListingMatches
from statloom.streaming.shoppers import ShopperFeatures
from statloom.streaming.upsert import UpsertTable
from tests.comparing import assert_matches_sql, assert_same_rows


def run_stream_with_crash(make_job, table_path: str, job_dir: Path):
    """Stream shuffled rows in two parts, simulating a crash after the first is written but before it is committed."""
    rows = pq.read_table(table_path)
    input_dir = job_dir / "inbox"
    input_dir.mkdir()
    first_indices, second_indices = np.array_split(
        np.random.default_rng(0).permutation(len(rows)), 2
    )
    pq.write_table(rows.take(first_indices), input_dir / "first.parquet")
    make_job(str(job_dir)).catch_up(str(input_dir))
    for commit_file in (job_dir / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    pq.write_table(rows.take(second_indices), input_dir / "second.parquet")
    return make_job(str(job_dir)).catch_up(str(input_dir))


@pytest.mark.parametrize(
    "job, table_name, sql",
    [
        (DailySearchMeans, "search_log", results_sql.DAILY_SEARCH_MEANS),
        (PeriodChanges, "tmax_readings", results_sql.PERIOD_CHANGES),
        (DailyMaxima, "tmax_readings", results_sql.DAILY_MAXIMA),
        (ShopperFeatures, "order_products", results_sql.SHOPPER_FEATURES),
        (ListingMatches, "listings", results_sql.LISTING_MATCHES),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_matches_sql(spark, odd_dir, tmp_path, job, table_name, sql):
    result_df = run_stream_with_crash(
        lambda path: job(spark, path), f"{odd_dir}/{table_name}.parquet", tmp_path
    )
    assert_matches_sql(result_df, sql, odd_dir)


def test_keeps_latest_profile_per_url(spark, odd_dir, tmp_path):
    profiles = faculty.profiles(read_table(spark, odd_dir, "faculty_pages")).collect()
    latest_by_url = {
        row["url"]: row
        for row in sorted(profiles, key=lambda row: (row["fetched_at"], row["page_id"]))
    }
    df = run_stream_with_crash(
        lambda path: CurrentProfiles(spark, path),
        f"{odd_dir}/faculty_pages.parquet",
        tmp_path,
    )
    assert_same_rows(
        df, [[row[name] for name in df.columns] for row in latest_by_url.values()]
    )


def test_saved_model_scores_stream_with_unseen_categories(spark, odd_dir, tmp_path):
    logs_df = connections.get_valid_logs(read_table(spark, odd_dir, "connection_logs"))
    model = connections.fit_model(logs_df.filter("service != 'dns'"))
    model_path = str(tmp_path / "model")
    publish_pipeline(spark, model, model_path)
    result_df = run_stream_with_crash(
        lambda path: AnomalyScores(spark, path, model_path),
        f"{odd_dir}/connection_logs.parquet",
        tmp_path,
    )
    assert_same_rows(
        result_df,
        connections.score_logs(model, logs_df).select(result_df.columns).collect(),
    )


def test_upserts_are_idempotent_and_compacted(spark, frame, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    table = UpsertTable(
        spark, str(tmp_path), "key int, n long", sum_by_key, folders_per_merge=2
    )
    assert table.read().isEmpty()
    for batch_id in [0, 1, 2, 2, 3, 4, 4, 5, 6, 7, 8]:
        table.upsert(frame([(batch_id % 2, 1)], table.schema), batch_id)
    assert_same_rows(table.read(), [(0, 5), (1, 4)])
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2
    with pytest.raises(RuntimeError):
        table.upsert(frame([], table.schema), 0)


def test_token_skew_in_later_batches_adds_no_candidates_and_drops_no_matches(
    spark, frame, tmp_path
):
    def make_listing(listing_id, side, *tokens):
        return listing_id, side, sorted(["brand", *tokens])

    batches = [
        [make_listing("early", -1, "lamp", "red"), make_listing("bare", -1)],
        [make_listing(f"a{i}", -1, f"item{i}", f"code{i}") for i in range(1000)],
        [make_listing(f"b{i}", 1, f"ware{i}", f"mark{i}") for i in range(1000)],
        [make_listing("late", 1, "lamp")],
    ]
    job = ListingMatches(spark, str(tmp_path))
    scratch_root = Path(urlparse(get_scratch_root(spark)).path)
    for batch_id, rows in enumerate(batches):
        tables_before = set(scratch_root.glob("statloom-*/*"))
        job.absorb(frame(rows, "id string, side int, tokens array<string>"), batch_id)
        assert set(scratch_root.glob("statloom-*/*")) == tables_before
        assert job.candidates(batch_id).distinct().count() <= 2
    assert_same_rows(job.result(), [("early", "late", 2 / 3), ("bare", "late", 0.5)])


def test_compaction_limits_directory_count_across_restart(spark, frame, tmp_path):
    for batch_ids in (range(9), range(9, 20)):
        table = UpsertTable(spark, str(tmp_path), "n int", folders_per_merge=2)
        for batch_id in batch_ids:
            table.upsert(frame([(batch_id,)], "n int"), batch_id)
    assert_same_rows(table.read(), zip(range(20)))
    assert len(list(tmp_path.iterdir())) <= 6
