-- All itemized legs.
SELECT * EXCLUDE (source_row) FROM sourced_legs
