-- nearest_peers: DuckDB statement over the warehouse prelude (warehouse.sql).
SELECT CAST(row_number() OVER (ORDER BY population_gap, geocode) AS INTEGER) AS peer_rank,
       geocode, municipality, population, population_gap
FROM (
    SELECT geocode, municipality, population,
           abs(CAST(population AS BIGINT)
               - (SELECT CAST(population AS BIGINT) FROM dim_municipality WHERE geocode = 4100001)) AS population_gap
    FROM dim_municipality WHERE geocode <> 4100001
    ORDER BY population_gap, geocode LIMIT 5
)
