WITH smb AS (FROM smb_feed), revexp AS (FROM revexp_feed), empl AS (FROM empl_feed),
shares AS (
    SELECT
        source_name,
        input_data_date,
        column_name,
        count(*) AS row_count,
        count(*) FILTER (spelling IS NULL OR is_malformed) AS unusable,
        unusable / row_count AS unusable_share
    FROM ${judged_values}
    JOIN ${standing_deliveries} USING (delivery_id)
    GROUP BY source_name, input_data_date, column_name
),
compared AS (
    SELECT
        later.* EXCLUDE (unusable),
        earlier.unusable_share AS previous_share,
        abs(later.unusable_share - previous_share) AS shift,
        (later.unusable + earlier.unusable) / (later.row_count + earlier.row_count) AS pooled,
        sqrt(pooled * (1 - pooled) * (1 / later.row_count + 1 / earlier.row_count)) AS error
    FROM shares AS later
    ASOF LEFT JOIN shares AS earlier
        ON later.source_name = earlier.source_name
        AND later.column_name = earlier.column_name
        AND later.input_data_date > earlier.input_data_date
)
SELECT * EXCLUDE (shift, pooled, error), (shift >= 0.01 AND shift >= 3 * error) IS TRUE AS drifted
FROM compared
