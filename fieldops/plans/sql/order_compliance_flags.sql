SELECT order_id, status = 'Completed' AND NOT sla_breached AS compliant FROM fact_orders
