SELECT ['place', 'district', 'province', 'total'][bit_count(rolled_up) + 1] AS level,
       coalesce(province, '') AS province, coalesce(district, '') AS district, coalesce(name, '') AS place,
       articles, links, articles / (SELECT count(*) FROM filter_located) AS share
FROM (
    SELECT province, district, name, grouping(province, district, name) AS rolled_up,
           count(*) AS articles, count(DISTINCT link) AS links
    FROM filter_located JOIN place_names ON name = focus_location AND edition = 'current'
    GROUP BY ROLLUP (province, district, name)
)
