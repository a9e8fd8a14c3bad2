WITH RECURSIVE links AS (
    SELECT DISTINCT a.store, b.store AS other
    FROM raw_features a JOIN raw_features b USING (date, cpi)
    WHERE a.store <> b.store
),
reachable(store, member) AS (
    SELECT store, store FROM raw_features WHERE store IS NOT NULL
    UNION
    SELECT r.store, l.other FROM reachable r JOIN links l ON l.store = r.member
)
SELECT store, min(member) AS region_id, count(*) AS region_size FROM reachable GROUP BY store
