SELECT order_id, sla_breached = true AS breached, sla_breached = false AS not_breached
FROM fact_orders
