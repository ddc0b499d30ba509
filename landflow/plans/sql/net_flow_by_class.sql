-- net_flow_by_class: DuckDB statement over the warehouse prelude (warehouse.sql).
, sides AS (
    SELECT geocode, period, class_id_to AS class_id,
           CASE WHEN class_id_from <> class_id_to THEN area_ha ELSE 0 END AS inflow, 0 AS outflow
    FROM fact_transition
    UNION ALL
    SELECT geocode, period, class_id_from,
           0, CASE WHEN class_id_from <> class_id_to THEN area_ha ELSE 0 END
    FROM fact_transition
),
sums AS (
    SELECT geocode, period, class_id,
           CAST(sum(inflow) AS DECIMAL(30, 6)) AS inflow_ha, CAST(sum(outflow) AS DECIMAL(30, 6)) AS outflow_ha
    FROM sides GROUP BY geocode, period, class_id
)
SELECT s.geocode, s.period, c.class_name_pt AS class_name, s.inflow_ha, s.outflow_ha,
       CAST(s.inflow_ha - s.outflow_ha AS DECIMAL(31, 6)) AS net_ha
FROM sums s JOIN dim_class c ON c.class_id = s.class_id
