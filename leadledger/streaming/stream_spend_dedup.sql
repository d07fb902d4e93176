-- uses: clean_spend
-- The streamed spend table equals a batch clean of all lines.
SELECT * FROM clean_spend
