SELECT fact_orders.*, year, month, month_name
FROM fact_orders LEFT JOIN dim_date ON date_id = order_date_id
