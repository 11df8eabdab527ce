-- Each day's last delivery, with the delivery days around it; days_back is 0 for the latest.
SELECT
    delivery_id,
    input_data_date,
    lag(input_data_date) OVER (ORDER BY input_data_date) AS previous_date,
    lead(input_data_date) OVER (ORDER BY input_data_date) AS next_date,
    row_number() OVER (ORDER BY input_data_date DESC) - 1 AS days_back
FROM (
    FROM deliveries
    QUALIFY row_number() OVER (
        PARTITION BY input_data_date ORDER BY received_at DESC, delivery_id DESC
    ) = 1
)
