-- The valid finance rows of each day's standing delivery.
WITH revexp AS (FROM revexp_feed)
SELECT input_data_date, tin, year, revenue, expenditure
FROM ${valid_revexp}
JOIN ${standing_deliveries} USING (delivery_id)
