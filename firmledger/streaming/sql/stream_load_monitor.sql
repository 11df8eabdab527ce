SELECT
    source_name,
    date_trunc('month', received_on)::DATE AS month_start,
    count(*) AS row_count,
    count(*) FILTER (NOT is_valid) AS invalid_rows,
    count(*) FILTER (received_on > input_data_date + 7) AS late_rows,
    max(input_data_date) AS latest_data_date
FROM ${feed_validity}
JOIN (
    SELECT *, make_timestamp(epoch_us(received_at))::DATE AS received_on FROM deliveries
) USING (delivery_id)
GROUP BY ALL
