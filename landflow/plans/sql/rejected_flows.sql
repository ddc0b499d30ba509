-- rejected_flows: DuckDB statement over the warehouse prelude (warehouse.sql).
SELECT t.geocode, t.period, t.class_from, t.class_to, t.area_ha,
       CASE WHEN cf.class_id IS NULL AND ct.class_id IS NULL THEN 'both'
            WHEN cf.class_id IS NULL THEN 'origin' ELSE 'destination' END AS reason
FROM staging_transition t
LEFT JOIN dim_class cf ON cf.class_name_pt = t.class_from
LEFT JOIN dim_class ct ON ct.class_name_pt = t.class_to
WHERE cf.class_id IS NULL OR ct.class_id IS NULL
