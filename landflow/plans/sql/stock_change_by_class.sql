-- stock_change_by_class: DuckDB statement over the warehouse prelude (warehouse.sql).
, ends AS (
    SELECT geocode, class_id,
           CAST(sum(area_ha) FILTER (WHERE year = 1985) AS DECIMAL(20, 6)) AS area_first_ha,
           CAST(sum(area_ha) FILTER (WHERE year = 2025) AS DECIMAL(20, 6)) AS area_last_ha
    FROM fact_coverage WHERE year IN (1985, 2025) GROUP BY geocode, class_id
)
SELECT e.geocode, c.class_name_en, e.area_first_ha, e.area_last_ha,
       CAST(e.area_last_ha - e.area_first_ha AS DECIMAL(21, 6)) AS change_ha,
       CASE WHEN e.area_first_ha = 0 OR e.area_first_ha IS NULL OR e.area_last_ha IS NULL THEN NULL ELSE
        CAST(CAST(sign(e.area_last_ha - e.area_first_ha) * sign(e.area_first_ha)
                  * ((2000 * abs(CAST((e.area_last_ha - e.area_first_ha) * 1000000 AS HUGEINT))
                      + abs(CAST(e.area_first_ha * 1000000 AS HUGEINT)))
                     // (2 * abs(CAST(e.area_first_ha * 1000000 AS HUGEINT)))) AS DECIMAL(37, 0))
             * CAST(0.1 AS DECIMAL(2, 1)) AS DECIMAL(38, 1)) END AS change_pct
FROM ends e JOIN dim_class c ON c.class_id = e.class_id
