-- The gazetteer table with each row's source.
WITH docs AS (
  SELECT doc_id,
         list_transform(regexp_extract_all(text, 'Capital Name: ([^\n]*)', 1), lambda v: regexp_replace(v, '^\s+|\s+$', '', 'g')) AS names,
         list_transform(regexp_extract_all(text, 'Capital Latitude: ([^\n]*)', 1), lambda v: regexp_replace(v, '^\s+|\s+$', '', 'g')) AS lats,
         list_transform(regexp_extract_all(text, 'Capital Longitude: ([^\n]*)', 1), lambda v: regexp_replace(v, '^\s+|\s+$', '', 'g')) AS lons
  FROM gazetteer_texts
),
entries AS (
  SELECT doc_id, pos, names[pos] AS location,
         CASE WHEN regexp_full_match(lons[pos], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(lons[pos] AS DOUBLE) END AS lon,
         CASE WHEN regexp_full_match(lats[pos], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(lats[pos] AS DOUBLE) END AS lat
  FROM docs, LATERAL (SELECT unnest(generate_series(1, len(names))) AS pos)
  WHERE len(names) = len(lats) AND len(names) = len(lons) AND len(names) > 0
),
parsed AS (
  SELECT location, arg_max(lon, (doc_id, pos)) AS lon, arg_max(lat, (doc_id, pos)) AS lat
  FROM entries GROUP BY location
),
gazetteer AS (
  SELECT location, lon, lat FROM city_coords
  UNION ALL
  SELECT location, lon, lat FROM parsed WHERE location NOT IN (SELECT location FROM city_coords)
)
SELECT location, lon, lat, 'primary' AS source FROM city_coords
UNION ALL SELECT location, lon, lat, 'parsed' FROM parsed WHERE location NOT IN (SELECT location FROM city_coords)
