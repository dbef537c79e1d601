-- Date cells that hold something unreadable.
SELECT * FROM raw_cells
WHERE regexp_matches(column_name, '_(date|time)$')
    AND cell_text IS NOT NULL AND as_date(cell_text) IS NULL
