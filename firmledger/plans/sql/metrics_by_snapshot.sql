SELECT standing.input_data_date, mart.*
FROM ${standing_deliveries} AS standing
JOIN LATERAL (
    WITH chosen AS (SELECT standing.delivery_id) FROM ${chosen_delivery_mart}
) AS mart ON true
