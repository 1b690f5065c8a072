"""Tests for auditing tables whose ID count exceeds the per-task limit."""

import re

import pytest

from fieldops.plans import audits
from tests.support import assert_matches_reference_sql, write_tables


@pytest.mark.parametrize(
    "job", [audits.audit_foreign_keys, audits.profile_fact_columns]
)
def test_partition_count_scales_with_id_count(
    spark, tmp_path, as_if_large, monkeypatch, capsys, job
):
    monkeypatch.setattr(audits, "VALUES_PER_TASK", 100, raising=False)
    orders = [{"order_id": f"ORD{n}"} for n in [*range(1000), 7, 7]]
    order_ids = [
        *(f"ORD{n}" for n in range(500, 1100)),
        *["ORD7", "ORD9999", None] * 150,
    ]
    visits = [
        {"visit_id": f"VIS{n}", "order_id": order_id}
        for n, order_id in enumerate(order_ids)
    ]
    location = write_tables(tmp_path, fact_orders=orders, fact_engineer_visits=visits)

    result = job(spark, location)

    result.explain()
    partition_counts = re.findall(
        r"value#\d+, (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out
    )
    assert (
        partition_counts
        and max(map(int, partition_counts)) > (len(orders) + len(visits)) / 100
    )
    assert_matches_reference_sql(job, result, location)
