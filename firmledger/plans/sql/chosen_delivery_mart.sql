-- The yearly mart of the delivery in the one-row table "chosen".
WITH smb AS (SELECT * EXCLUDE (delivery_id) FROM smb_feed SEMI JOIN chosen USING (delivery_id)),
revexp AS (FROM revexp_feed SEMI JOIN chosen USING (delivery_id)),
empl AS (FROM empl_feed SEMI JOIN chosen USING (delivery_id))
FROM ${yearly_smb_metrics}
