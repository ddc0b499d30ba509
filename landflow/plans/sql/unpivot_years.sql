-- unpivot_years: DuckDB statement over the warehouse prelude (warehouse.sql).
, sheet_wide AS (
    SELECT row_id, geocode, municipality, state, biome, class_level_0, class_level_1, class_level_2,
           class_level_3, class_level_4, COLUMNS('^y[0-9]{4}$')
    FROM coverage_sheet
)
SELECT row_id, geocode, municipality, state, biome, class_level_0, class_level_1, class_level_2,
       class_level_3, class_level_4, CAST(substr(year_col, 2) AS INTEGER) AS year, CAST(cell AS DOUBLE) AS area_ha
FROM sheet_wide
UNPIVOT INCLUDE NULLS (cell FOR year_col IN (COLUMNS('^y[0-9]{4}$')))
