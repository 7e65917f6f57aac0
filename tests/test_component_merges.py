"""Tests for memory limits and sort keys in the connected components merge step, on synthetic graphs."""

import re

import numpy as np
import pyarrow as pa

from statloom.operators.graph import components


def test_wide_ids_trigger_merge_at_byte_limit():
    batch_bytes = []

    def generate_chain_batches():
        for start in range(0, 50_000, 1000):
            ids = pa.array([f"{i:01000d}" for i in range(start, start + 1001)])
            priorities = np.arange(start, start + 1001)
            batch = pa.record_batch(
                [ids[:-1], ids[1:], priorities[:-1], priorities[1:]],
                ["vertex", "neighbour", "vertex_priority", "neighbour_priority"],
            )
            batch_bytes.append(batch.nbytes)
            yield batch

    merged = next(
        components._merge_arc_batches(
            [], components.ARCS_PER_MERGE, generate_chain_batches()
        )
    )
    assert sum(batch_bytes[:-1]) < components.BYTES_PER_MERGE
    assert len(merged) == 1000 * len(batch_bytes) + 1 and merged[
        "piece"
    ].unique().to_pylist() == ["0" * 1000]


def test_graphs_with_shared_ids_are_sorted_by_vertex_and_labelled_separately(
    frame, capsys
):
    sizes = {"a": 4, "b": 6}
    chains = [
        (name, i, i + 1)
        for name, size in sizes.items()
        for i in range(24)
        if (i + 1) % size
    ]
    edges = frame(chains, "network string, low_id long, high_id long")
    components._contract_graph(edges, ["network"], 0, 20, None).explain()
    assert set(re.findall(r"(?:Sort |keys=)\[(\w+)", capsys.readouterr().out)) == {
        "vertex"
    }
    labels = components.label_components(
        edges, ["network"], arcs_per_merge=20
    ).toPandas()
    actual = sorted(
        (name, sorted(group.vertex))
        for (name, _), group in labels.groupby(["network", "label"])
    )
    assert actual == [
        (name, list(range(i, i + size)))
        for name, size in sizes.items()
        for i in range(0, 24, size)
    ]
