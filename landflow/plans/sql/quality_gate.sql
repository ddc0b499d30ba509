-- quality_gate: DuckDB statement over the warehouse prelude (warehouse.sql).
SELECT "check", observed, coalesce(passed AND observed IS NOT NULL, false) AS passed FROM (
    SELECT 'anchor_population' AS "check",
           CASE WHEN count(*) > 0 THEN string_agg(CAST(population AS VARCHAR), ',' ORDER BY CAST(population AS VARCHAR)) END AS observed,
           min(population) = 487213 AND max(population) = 487213 AS passed
    FROM (SELECT DISTINCT population FROM staging_population WHERE geocode = 4100001)
    UNION ALL
    SELECT 'coverage_geocodes', CAST(count(DISTINCT geocode) AS VARCHAR),
           count(DISTINCT geocode) = (SELECT count(DISTINCT geocode) FROM dim_municipality)
    FROM staging_coverage
    UNION ALL
    SELECT 'anchor_urban_2025', CAST(CAST(sum(area_ha) AS DECIMAL(30, 6)) AS VARCHAR),
           sum(area_ha) > 0 AND sum(area_ha) < 43100
    FROM staging_coverage
    WHERE geocode = 4100001 AND year = 2025
      AND coalesce(class_level_4, class_level_3, class_level_2, class_level_1, class_level_0) = '4.2. Built-up Area'
    UNION ALL
    SELECT 'periods', string_agg(period, ',' ORDER BY period),
           string_agg(period, ',' ORDER BY period) = '1985-1995,1995-2005,2005-2015,2015-2025'
    FROM (SELECT DISTINCT period FROM staging_transition)
    UNION ALL
    SELECT 'orphan_coverage_rows', CAST(count(*) AS VARCHAR), count(*) = 0
    FROM staging_coverage WHERE geocode NOT IN (SELECT geocode FROM dim_municipality)
    UNION ALL
    SELECT 'anchor_flow_2015_2025', CAST(CAST(sum(area_ha) AS DECIMAL(30, 6)) AS VARCHAR),
           sum(area_ha) > 42669 AND sum(area_ha) < 43531
    FROM fact_transition WHERE geocode = 4100001 AND period = '2015-2025'
)
