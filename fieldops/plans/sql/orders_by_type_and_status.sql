SELECT order_type, status, count(order_id) AS total_orders FROM fact_orders GROUP BY ALL
