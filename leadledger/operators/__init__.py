"""Generic DataFrame operators: keep-first dedup, grouped measures, ordering, upserts."""
