-- check_foreign_keys: DuckDB statement over the warehouse prelude (warehouse.sql).
SELECT reference, CAST(missing_rows AS BIGINT) AS missing_rows, missing_rows = 0 AS passed FROM (
    SELECT 'fact_coverage.geocode' AS reference, count(*) AS missing_rows FROM fact_coverage
      WHERE geocode NOT IN (SELECT geocode FROM dim_municipality)
    UNION ALL SELECT 'fact_transition.geocode', count(*) FROM fact_transition
      WHERE geocode NOT IN (SELECT geocode FROM dim_municipality)
    UNION ALL SELECT 'fact_coverage.class_id', count(*) FROM fact_coverage
      WHERE class_id NOT IN (SELECT class_id FROM dim_class)
    UNION ALL SELECT 'fact_transition.class_id_from', count(*) FROM fact_transition
      WHERE class_id_from NOT IN (SELECT class_id FROM dim_class)
    UNION ALL SELECT 'fact_transition.class_id_to', count(*) FROM fact_transition
      WHERE class_id_to NOT IN (SELECT class_id FROM dim_class)
)
