WITH delivered AS (FROM ${register_snapshots}),
entries AS (SELECT tin, start_date, min(input_data_date) AS first_seen FROM delivered GROUP BY ALL)
SELECT
    tin, start_date, first_seen,
    count(*)::INT AS missed_snapshots,
    (first_seen - start_date)::INT AS delay_days
FROM entries
JOIN (SELECT DISTINCT input_data_date FROM delivered)
    ON input_data_date >= start_date AND input_data_date < first_seen
GROUP BY ALL
