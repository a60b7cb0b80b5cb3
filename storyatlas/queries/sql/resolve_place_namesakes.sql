WITH name_areas AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS areas
    FROM (SELECT DISTINCT trim(regexp_replace(lower(locations), '[\pZ\t-\r\x85]+', ' ', 'g')) AS name, province, district
          FROM gazetteer WHERE COLUMNS(*) IS NOT NULL)
), witnesses AS (
    SELECT article_id AS witness_of, place, score, province AS own_province, district AS own_district
    FROM location_scores JOIN name_areas ON name = place AND areas = 1
), supported AS (
    SELECT article_id, focus_location, areas, province, district,
           coalesce(sum(score) FILTER (WHERE own_district = district), 0)::BIGINT AS district_support,
           coalesce(sum(score), 0)::BIGINT AS province_support
    FROM locate_articles JOIN name_areas ON name = focus_location
         LEFT JOIN witnesses ON witness_of = article_id AND place != focus_location AND own_province = province
    GROUP BY ALL
)
SELECT * FROM supported
QUALIFY 1 = row_number() OVER (
    PARTITION BY article_id ORDER BY district_support DESC, province_support DESC, province, district)
