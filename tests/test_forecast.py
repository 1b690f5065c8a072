import shutil
from datetime import timedelta

import pytest

from fieldops.models.forecast import forecast_daily_orders
from tests.support import (
    CALENDAR,
    DAYS,
    as_tuples,
    query_duckdb,
    assert_same_rows,
    key_of_day,
    write_with_modified_future,
    write_table,
    write_tables,
)


def test_forecast_captures_seasonality_and_ignores_outlier(spark, tmp_path):
    def get_demand(day, order_type: str) -> int:
        is_winter_peak = order_type == "Repair" and day.month == 12 and day.day > 3
        outlier_orders = 3000 * (day == DAYS[-1] - timedelta(days=35))
        return (4 if day.weekday() >= 5 else 12) * (
            2 if is_winter_peak else 1
        ) + outlier_orders

    placed_orders = [
        (d, order_type)
        for d in DAYS
        for order_type in ("Repair", None)
        for _ in range(get_demand(d, order_type))
    ]
    orders = [
        {
            "order_id": f"ORD{n}",
            "order_date_id": key_of_day(day),
            "order_type": order_type,
        }
        for n, (day, order_type) in enumerate(placed_orders)
    ]
    rows = forecast_daily_orders(
        spark, write_tables(tmp_path, fact_orders=orders)
    ).collect()
    assert len(rows) == 2 * 28
    assert all(
        row.forecast_orders == pytest.approx(row.actual_orders, rel=0.25)
        for row in rows
    )


def test_forecast_total_is_close_to_actual_total(spark, sample):
    forecast_pdf = forecast_daily_orders(spark, sample).toArrow().to_pandas()
    assert (forecast_pdf.forecast_orders >= 0).all()
    assert set(forecast_pdf.groupby(["region", "order_type"], dropna=False).size()) == {
        28
    }
    assert forecast_pdf.forecast_orders.sum() == pytest.approx(
        forecast_pdf.actual_orders.sum(), rel=0.2
    )


@pytest.mark.parametrize(
    ("weeks_earlier", "least_gain"), [(0, 0.2), (8, 0.1), (21, 0.1)]
)
def test_forecast_outperforms_recent_mean_baseline(
    spark, tmp_path, large_sample, weeks_earlier, least_gain
):
    calendar = CALENDAR[: len(CALENDAR) - 7 * weeks_earlier]
    write_table(tmp_path / "dim_date.parquet", "dim_date", calendar)
    for name in ("fact_orders.parquet", "dim_customers.parquet"):
        shutil.copy(f"{large_sample}/{name}", tmp_path)
    recent_mean_sql = f"""
        SELECT region, order_type, count(DISTINCT order_id) / 28
        FROM fact_orders LEFT JOIN dim_customers USING (customer_id)
        WHERE order_date_id IN {tuple(day[0] for day in calendar[-56:-28])}
        GROUP BY ALL
    """
    means = {
        row[:2]: row[2]
        for row in as_tuples(query_duckdb(str(tmp_path), recent_mean_sql))
    }

    rows = forecast_daily_orders(spark, str(tmp_path)).collect()

    forecast_error = sum(abs(row.forecast_orders - row.actual_orders) for row in rows)
    baseline_error = sum(abs(means.get(row[:2], 0) - row.actual_orders) for row in rows)
    assert forecast_error <= (1 - least_gain) * baseline_error


def test_forecast_does_not_leak_holdout_data(spark, tmp_path, messy):
    holdout_start = key_of_day(DAYS[-28])
    modified_location = write_with_modified_future(
        tmp_path, messy, "fact_orders", holdout_start, {"order_type": "New"}
    )
    original_df, modified_df = (
        forecast_daily_orders(spark, location)
        for location in (messy, modified_location)
    )
    assert_same_rows(
        modified_df.drop("actual_orders"), original_df.drop("actual_orders")
    )
