-- rejected_flow_summary: DuckDB statement over the warehouse prelude (warehouse.sql).
, rejected AS (
    SELECT t.geocode, t.period, t.class_from, t.class_to, t.area_ha,
           cf.class_id IS NULL AS miss_from, ct.class_id IS NULL AS miss_to
    FROM staging_transition t
    LEFT JOIN dim_class cf ON cf.class_name_pt = t.class_from
    LEFT JOIN dim_class ct ON ct.class_name_pt = t.class_to
    WHERE cf.class_id IS NULL OR ct.class_id IS NULL
),
sides AS (
    SELECT geocode, period, class_from AS label, 'origin' AS side, area_ha FROM rejected WHERE miss_from
    UNION ALL
    SELECT geocode, period, class_to, 'destination', area_ha FROM rejected WHERE miss_to
)
SELECT geocode, period, label, side, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(area_ha) AS DECIMAL(30, 6)) AS area_ha
FROM sides GROUP BY geocode, period, label, side
