-- availability_grid: DuckDB statement over the warehouse prelude (warehouse.sql).
, grid AS (
    SELECT r.geocode, p.period
    FROM (SELECT DISTINCT geocode FROM resolved_slugs) r,
         (SELECT unnest(['1985-1995', '1995-2005', '2005-2015', '2015-2025']) AS period) p
)
SELECT g.geocode, g.period,
       EXISTS (SELECT 1 FROM staging_transition t WHERE t.geocode = g.geocode AND t.period = g.period) AS available
FROM grid g
