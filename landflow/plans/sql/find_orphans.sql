-- find_orphans: DuckDB statement over the warehouse prelude (warehouse.sql).
SELECT geocode, municipality, CAST(count(*) AS BIGINT) AS orphan_rows
FROM staging_coverage WHERE geocode NOT IN (SELECT geocode FROM dim_municipality)
GROUP BY geocode, municipality
