SELECT exchange_id, city || ' Exchange' AS label FROM dim_exchanges
