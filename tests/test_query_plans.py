"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from fieldops import catalog
from fieldops.operators.device_reports import accepted, parse_reports
from fieldops.plans import (
    customers,
    dashboard,
    fact_builds,
    orders,
    recurrence,
    views,
    visits,
)
from fieldops.sources.tables import Tables
from fieldops.warehouse import VIEWS, Warehouse


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize("view", VIEWS)
def test_view_scans_each_table_once_and_shuffles_only_aggregates(
    spark, sample, plan_of, view
):
    plan = plan_of(Warehouse(spark, sample).publish(view))
    assert count_plan_operators(plan, "Scan parquet") == 2
    assert count_plan_operators(plan, "BroadcastHashJoin") == 1
    assert count_plan_operators(plan, "Exchange") == 1 + count_plan_operators(
        plan, "Window"
    )


def test_view_prunes_unused_columns(spark, sample, plan_of):
    plan = plan_of(views.vw_sla_compliance(spark, sample))
    assert "ReadSchema: struct<customer_id:string,region:string>" in plan
    assert "sla_target_days" not in plan


def test_facts_are_aggregated_before_joining_large_dimension(
    spark, sample, plan_of, as_if_large
):
    plan = plan_of(views.vw_sla_compliance(spark, sample))
    assert "Broadcast" not in plan
    assert plan.index(") HashAggregate") < plan.index(") SortMergeJoin")


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (dashboard.slice_by_region, "In(region"),
        (dashboard.slice_by_team, "In(team"),
        (dashboard.slice_by_customer_type, "EqualTo(customer_type"),
    ],
)
def test_slicer_filters_are_pushed_down(spark, sample, plan_of, job, pushed):
    assert re.search(
        rf"PushedFilters: .*{re.escape(pushed)}", plan_of(job(spark, sample))
    )


@pytest.mark.parametrize(
    "job", [customers.top_fault_customers, visits.visit_audit_sample]
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample, plan_of, job):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(job(spark, sample)))


def test_flag_repeat_faults_uses_at_most_two_scans(spark, sample, plan_of):
    flagged_df = fact_builds.flag_repeat_faults(spark, sample)
    flagged_df.collect()
    assert (
        plan_of(flagged_df).partition("== Initial Plan ==")[0].count("Scan parquet")
        <= 2
    )


def test_catalog_view_aggregates_facts_before_join(spark, sample, plan_of, as_if_large):
    view = VIEWS["vw_sla_compliance"]
    plan = plan_of(
        spark.sql(
            catalog.build_view_sql(Tables(spark, sample), view.statement, view.sources)
        )
    )
    assert plan.index(") HashAggregate") < plan.index(") SortMergeJoin")


def test_catalog_view_over_source_files_avoids_per_row_regex(spark, sample, plan_of):
    view = VIEWS["vw_sla_compliance"]
    plan = plan_of(
        spark.sql(
            catalog.build_view_sql(Tables(spark, sample), view.statement, view.sources)
        )
    )
    assert not re.search("regexp|RLIKE", plan)


def test_orders_wide_detects_hot_keys_once(spark, messy, as_if_large, monkeypatch):
    dataframe_cls = type(spark.range(0))
    take_calls = []
    original_take = dataframe_cls.take
    monkeypatch.setattr(
        dataframe_cls,
        "take",
        lambda df, limit: take_calls.append(limit) or original_take(df, limit),
    )
    orders.orders_wide(spark, messy)
    assert len(take_calls) == 1


def test_json_payload_is_parsed_once(spark, sample, plan_of):
    reports_df = accepted(parse_reports(Tables(spark, sample).read("visit_feed")))
    assert plan_of(reports_df).count("from_json") == 1


@pytest.mark.parametrize(
    "job",
    [
        fact_builds.flag_repeat_faults,
        orders.rolling_breach_rate,
        orders.order_growth_by_month,
        recurrence.early_life_faults,
        recurrence.last_order_before_fault,
        visits.engineer_slot_clashes,
    ],
)
def test_plan_has_no_cartesian_joins_nested_loops_or_python_udfs(
    spark, messy, plan_of, as_if_large, job
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InPandas", plan_of(job(spark, messy))
    )
