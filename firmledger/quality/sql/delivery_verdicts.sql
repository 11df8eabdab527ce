WITH counted AS (
    SELECT
        delivery_id, source_name, input_data_date, received_at,
        count(is_valid) AS row_count,
        count(*) FILTER (NOT is_valid) AS invalid_rows
    FROM (SELECT *, unnest(['smb', 'revexp', 'empl']) AS source_name FROM deliveries)
    LEFT JOIN ${feed_validity} USING (delivery_id, source_name)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (received_at),
    CASE
        WHEN invalid_rows > 0 THEN 'refused'
        WHEN row_number() OVER (
            PARTITION BY source_name, input_data_date, invalid_rows
            ORDER BY received_at DESC, delivery_id DESC
        ) = 1 THEN 'current'
        ELSE 'replaced'
    END AS verdict
FROM counted
