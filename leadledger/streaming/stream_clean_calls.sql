-- uses: typed_calls, clean_calls
-- The streamed calls table equals a batch clean of all rows.
SELECT * FROM clean_calls
