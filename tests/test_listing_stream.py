"""Test candidate pair generation in the listing stream using synthetic micro-batches."""

from statloom.streaming.listings import ListingMatches
from tests.comparing import assert_same_rows


def test_pair_sharing_one_key_is_emitted_as_candidate_once(spark, frame, tmp_path):
    batches = [
        [
            ("a1", -1, ["lamp"]),
            ("b1", 1, ["lamp"]),
            ("a2", -1, ["desk"]),
            ("a3", -1, ["red", "sofa"]),
        ],
        [
            ("b2", 1, ["desk", "oak"]),
            ("b3", 1, ["sofa"]),
            ("a4", -1, ["rug"]),
            ("b4", 1, ["rug"]),
        ],
    ]
    job = ListingMatches(spark, str(tmp_path))
    candidate_counts = []
    for batch_id, rows in enumerate(batches):
        job.absorb(frame(rows, "id string, side int, tokens array<string>"), batch_id)
        candidate_counts.append(job.candidates(batch_id).count())
    assert candidate_counts == [1, 3]
    assert_same_rows(
        job.result(),
        [("a1", "b1", 1.0), ("a2", "b2", 0.5), ("a3", "b3", 0.5), ("a4", "b4", 1.0)],
    )
