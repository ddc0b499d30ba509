-- reconcile_chain: DuckDB statement over the warehouse prelude (warehouse.sql).
, target AS (SELECT class_id FROM dim_class WHERE class_name_en = '4.2. Built-up Area'),
flows AS (
    SELECT geocode,
           count(DISTINCT period) AS periods,
           CAST(sum(CASE WHEN class_id_to IN (SELECT class_id FROM target) AND class_id_from NOT IN (SELECT class_id FROM target) THEN area_ha
                         WHEN class_id_from IN (SELECT class_id FROM target) AND class_id_to NOT IN (SELECT class_id FROM target) THEN -area_ha
                         ELSE 0 END) AS DECIMAL(31, 6)) AS net_flow_ha
    FROM fact_transition
    WHERE period IN ('1985-1995', '1995-2005', '2005-2015', '2015-2025')
    GROUP BY geocode
    HAVING count(DISTINCT period) = 4
),
stock AS (
    SELECT geocode,
           sum(area_ha) FILTER (WHERE year = 2025) AS last_ha,
           sum(area_ha) FILTER (WHERE year = 1985) AS first_ha
    FROM fact_coverage WHERE class_id IN (SELECT class_id FROM target) AND year IN (1985, 2025)
    GROUP BY geocode
)
SELECT f.geocode, f.net_flow_ha,
       CAST(s.last_ha - s.first_ha AS DECIMAL(21, 6)) AS stock_change_ha,
       CAST(f.net_flow_ha - CAST(s.last_ha - s.first_ha AS DECIMAL(21, 6)) AS DECIMAL(32, 6)) AS diff_ha,
       coalesce(abs(f.net_flow_ha - CAST(s.last_ha - s.first_ha AS DECIMAL(21, 6))) <= 1.0, false) AS within
FROM flows f LEFT JOIN stock s ON s.geocode = f.geocode
