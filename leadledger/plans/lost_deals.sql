-- uses: clean_deals
-- Deals with a lost reason or a stage naming a loss.
SELECT row_seq, deal_id, stage, lost_reason, deal_owner_name
FROM clean_deals
WHERE lost_reason IS NOT NULL
   OR coalesce(lower(stage) LIKE '%lost%' OR lower(stage) LIKE '%проиграно%'
               OR lower(stage) LIKE '%отказ%', false)
