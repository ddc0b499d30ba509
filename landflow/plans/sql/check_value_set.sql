-- check_value_set: DuckDB statement over the warehouse prelude (warehouse.sql).
, staged AS (SELECT DISTINCT period AS value FROM staging_transition WHERE period IS NOT NULL),
wanted AS (SELECT unnest(['1985-1995', '1995-2005', '2005-2015', '2015-2025']) AS value)
SELECT value, 'unexpected' AS problem FROM staged WHERE value NOT IN (SELECT value FROM wanted)
UNION ALL
SELECT value, 'missing' FROM wanted WHERE value NOT IN (SELECT value FROM staged)
