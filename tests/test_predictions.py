"""Test models for holdout accuracy, data leakage, and handling of dirty or missing history."""

import random
from pathlib import Path

import pandas as pd
import pytest

from fieldops.models import predictions
from tests.brute_force import read_deduplicated
from tests.support import (
    query_duckdb,
    assert_same_rows,
    write_with_modified_future,
    write_tables,
)

# Minimum ROC AUC and ground-truth label query for each classifier.
CLASSIFIERS = {
    "predict_sla_breach": (
        0.64,
        """
        SELECT DISTINCT order_id, sla_breached
        FROM fact_orders JOIN dim_date ON date_id = order_date_id
        WHERE year = 2025 AND status = 'Completed' AND sla_breached IS NOT NULL
        """,
    ),
    "predict_missed_visit": (
        0.60,
        """
        SELECT DISTINCT visit_id, visit_status = 'Missed'
        FROM fact_engineer_visits JOIN dim_date ON date_id = scheduled_date_id
        WHERE year = 2025 AND visit_status IN ('Completed', 'Missed')
        """,
    ),
    "predict_repeat_fault": (
        0.65,
        """
        WITH tickets AS (FROM fact_fault_tickets JOIN dim_date ON date_id = reported_date_id)
        SELECT t.ticket_id, bool_or(later.full_date - t.full_date BETWEEN 1 AND 30)
        FROM tickets AS t JOIN tickets AS later USING (customer_id)
        WHERE t.date_id BETWEEN 20250101 AND 20251201
        GROUP BY ALL
        """,
    ),
}

# Per job: (fact table, start date key, overrides). Rows that are still scored must keep their scores.
FUTURE_LEAKAGE_CASES = {
    "predict_sla_breach": (
        "fact_orders",
        20250101,
        {"sla_breached": True, "actual_completion_days": 50},
    ),
    "predict_resolution_hours": (
        "fact_fault_tickets",
        20250101,
        {"resolution_time_hours": 500.0, "resolved_date_id": None},
    ),
    "predict_missed_visit": (
        "fact_engineer_visits",
        20250101,
        {"visit_status": "Missed", "visit_outcome": None, "travel_time_minutes": 1},
    ),
    "predict_repeat_fault": ("fact_fault_tickets", 20250901, {"customer_id": None}),
}


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("name", CLASSIFIERS)
class TestClassifiersOnTheNextYear:
    @pytest.fixture(scope="class")
    @classmethod
    def scored(cls, side_by_side, sample):
        return side_by_side(
            lambda spark, name: getattr(predictions, name)(spark, sample).toArrow()
        )

    def test_meets_min_auc_and_is_calibrated(self, scored, sample, name):
        scored_table, (min_auc, labels_sql) = scored[name].result(), CLASSIFIERS[name]
        assert_same_rows(scored_table.select([0, 1]), query_duckdb(sample, labels_sql))
        labels = scored_table[1].to_pandas()
        probabilities = scored_table[2].to_pandas()
        assert probabilities.between(0, 1).all()
        assert area_under_roc(labels, probabilities) >= min_auc
        assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.03)


@pytest.mark.parametrize("name", FUTURE_LEAKAGE_CASES)
class TestScoresOfMessyRows:
    @pytest.fixture(scope="class")
    @classmethod
    def scores(cls, side_by_side, tmp_path_factory, messy):
        folder = tmp_path_factory.mktemp("futures")

        def score_original_and_modified(spark, name: str) -> list[dict]:
            modified_location = write_with_modified_future(
                folder / name, messy, *FUTURE_LEAKAGE_CASES[name]
            )
            job = getattr(predictions, name)
            return [
                {row[0]: row[2] for row in job(spark, location).collect()}
                for location in (messy, modified_location)
            ]

        return side_by_side(score_original_and_modified, large=True)

    def test_scores_are_valid_and_do_not_leak_future_data(self, scores, name):
        subset_scores, all_scores = sorted(scores[name].result(), key=len)
        assert subset_scores and all(
            0 < estimate < 10_000 for estimate in all_scores.values()
        )
        assert {key: all_scores[key] for key in subset_scores} == pytest.approx(
            subset_scores, rel=1e-4
        )


def test_resolution_predictions_outperform_median_baseline(spark, sample):
    scored_pdf = (
        predictions.predict_resolution_hours(spark, sample).toArrow().to_pandas()
    )
    tickets_pdf = pd.DataFrame(read_deduplicated(sample, "fact_fault_tickets"))
    training_hours = tickets_pdf.resolution_time_hours[
        tickets_pdf.reported_date_id // 10_000 == 2024
    ]
    actual_hours = scored_pdf.resolution_time_hours
    baseline_mae = (
        (actual_hours - training_hours[training_hours > 0].median()).abs().mean()
    )
    assert (
        actual_hours - scored_pdf.predicted_hours
    ).abs().mean() <= 0.93 * baseline_mae
    assert (scored_pdf.predicted_hours > 0).all()


@pytest.mark.parametrize("name", ["predict_missed_visit", "predict_resolution_hours"])
def test_scores_row_with_null_features_without_training_data(spark, tmp_path, name):
    visit = {
        "visit_id": "VIS1",
        "scheduled_date_id": 20250301,
        "visit_status": "Missed",
    }
    ticket = {
        "ticket_id": "TCK1",
        "reported_date_id": 20250301,
        "resolution_time_hours": 5.0,
    }
    location = write_tables(
        tmp_path, fact_engineer_visits=[visit], fact_fault_tickets=[ticket]
    )
    ((_, _, estimate),) = getattr(predictions, name)(spark, location).collect()
    assert 0 < estimate < 100


def test_pending_order_risk_reflects_engineer_and_reuses_saved_model(
    spark, tmp_path: Path
):
    rng = random.Random(5)
    breach_rates = {"PROMPT": 0.1, "SLOW": 0.5}
    completed_orders = [
        {
            "order_id": f"ORD{engineer}{n}",
            "engineer_id": engineer,
            "order_date_id": 20240301,
            "status": "Completed",
            "sla_breached": rng.random() < rate,
        }
        for engineer, rate in breach_rates.items()
        for n in range(1500)
    ]
    pending_orders = [
        {
            "order_id": f"{engineer}",
            "engineer_id": engineer,
            "order_date_id": date_key,
            "status": "Pending",
        }
        for engineer, date_key in (
            ("PROMPT", 20250228),
            ("SLOW", 20250228),
            ("NEW", 20250228),
            (None, 0),
        )
    ]
    model_path = str(tmp_path / "model")
    source_with_history = write_tables(
        tmp_path / "first", fact_orders=completed_orders + pending_orders
    )
    risks = dict(
        predictions.pending_order_risk(spark, source_with_history, model_path).collect()
    )

    assert 0 < risks.pop("None") < 1
    assert risks == pytest.approx(breach_rates | {"NEW": 0.3}, abs=0.07)

    source_without_history = write_tables(
        tmp_path / "later", fact_orders=pending_orders[:3]
    )
    assert (
        dict(
            predictions.pending_order_risk(
                spark, source_without_history, model_path
            ).collect()
        )
        == risks
    )
