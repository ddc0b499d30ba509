-- nearest_peers_all: DuckDB statement over the warehouse prelude (warehouse.sql).
, peer_pairs AS (
    SELECT a.geocode, b.geocode AS peer_geocode,
           abs(CAST(a.population AS BIGINT) - CAST(b.population AS BIGINT)) AS population_gap
    FROM dim_municipality a JOIN dim_municipality b ON a.geocode <> b.geocode
),
peers_all AS (
    SELECT geocode,
           CAST(row_number() OVER (PARTITION BY geocode ORDER BY population_gap, peer_geocode) AS INTEGER) AS peer_rank,
           peer_geocode, population_gap
    FROM peer_pairs
    QUALIFY row_number() OVER (PARTITION BY geocode ORDER BY population_gap, peer_geocode) <= 5
),
peer_groups AS (
    SELECT geocode AS anchor_geocode, geocode AS member_geocode, 0 AS peer_rank FROM dim_municipality
    UNION ALL
    SELECT geocode, peer_geocode, peer_rank FROM peers_all
)
SELECT geocode, peer_rank, peer_geocode, population_gap FROM peers_all
