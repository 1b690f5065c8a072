from pathlib import Path

import numpy as np
import pandas as pd

from fieldops.domain import FAULT_TYPES
from fieldops.models import clusters
from fieldops.models.clusters import cluster_exchanges_by_fault_mix
from tests.brute_force import read_deduplicated
from tests.support import assert_same_rows, read_records, write_tables


def write_fault_tables(output_dir: Path, faults: dict[str, list]) -> str:
    tickets = [
        {"ticket_id": f"{exchange}-{n}", "exchange_id": exchange, "fault_type": fault}
        for exchange, exchange_faults in faults.items()
        for n, fault in enumerate(exchange_faults)
    ]
    exchanges = [{"exchange_id": exchange} for exchange in faults]
    return write_tables(
        output_dir, fact_fault_tickets=tickets * 2, dim_exchanges=exchanges
    )


def test_clusters_are_compact_and_numbered_by_min_exchange_id(spark, sample):
    actual = cluster_exchanges_by_fault_mix(spark, sample).toArrow().to_pandas()
    actual = actual.set_index("exchange_id").sort_index()
    tickets = pd.DataFrame(read_deduplicated(sample, "fact_fault_tickets"))
    exchange_ids = [row["exchange_id"] for row in read_records(sample, "dim_exchanges")]
    tickets = tickets[
        tickets.fault_type.isin(FAULT_TYPES) & tickets.exchange_id.isin(exchange_ids)
    ]
    points = pd.crosstab(tickets.exchange_id, tickets.fault_type, normalize="index")
    centroids = points.groupby(actual.cluster_id).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert actual.tickets.to_dict() == tickets.exchange_id.value_counts().to_dict()
    assert list(actual.cluster_id.unique()) == [1, 2, 3, 4]
    assert np.allclose(
        actual.distance, distances[np.arange(len(actual)), actual.cluster_id - 1]
    )
    assert (distances.argmin(axis=1) + 1 == actual.cluster_id).mean() >= 0.98
    assert (actual.distance**2).sum() <= 0.35 * (
        (points - points.mean()) ** 2
    ).to_numpy().sum()


def test_closest_two_of_five_fault_mixes_share_a_cluster(spark, tmp_path):
    a, b, c, d, e = FAULT_TYPES
    faults = {"X1": [d], "X2": [a], "X3": [b, None], "X4": [c], "X5": [a, a, a, e]}
    actual = cluster_exchanges_by_fault_mix(spark, write_fault_tables(tmp_path, faults))
    distance = 2**0.5 / 8
    expected = [("X1", 1, 1, 0.0), ("X3", 1, 3, 0.0), ("X4", 1, 4, 0.0)]
    assert_same_rows(
        actual, [*expected, ("X2", 1, 2, distance), ("X5", 4, 2, distance)]
    )


def test_one_cluster_per_fault_mix_when_fewer_mixes_than_k(spark, tmp_path):
    faults = {
        "X1": ["Slow Speed"],
        "X2": ["Line Fault"],
        "X3": ["Slow Speed"],
        "X4": ["slow"],
    }
    actual = cluster_exchanges_by_fault_mix(spark, write_fault_tables(tmp_path, faults))
    assert_same_rows(actual, [("X1", 1, 1, 0.0), ("X2", 1, 2, 0.0), ("X3", 1, 1, 0.0)])


def test_empty_clusters_are_reseeded_with_worst_fitting_points(
    spark, tmp_path, monkeypatch
):
    fit = clusters._best_model
    monkeypatch.setattr(
        clusters, "_best_model", lambda points, _, seed: fit(points, 2, seed)
    )
    a, b, *_ = FAULT_TYPES
    faults = {f"X{n}": [a] * n + [b] * (30 - n) for n in (1, 2, 6, 25, 29, 30)}

    actual = cluster_exchanges_by_fault_mix(spark, write_fault_tables(tmp_path, faults))

    expected = {"X1": 1, "X2": 1, "X25": 2, "X29": 3, "X30": 3, "X6": 4}
    assert_same_rows(actual.select("exchange_id", "cluster_id"), expected.items())
