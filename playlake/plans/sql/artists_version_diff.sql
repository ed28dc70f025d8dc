SELECT n.artist_id, CASE WHEN o.known THEN 'changed' ELSE 'added' END AS change_type,
       o.name AS old_name, n.name AS new_name, o.location AS old_location, n.location AS new_location,
       o.latitude AS old_latitude, n.latitude AS new_latitude,
       o.longitude AS old_longitude, n.longitude AS new_longitude
FROM ${updated_artists} AS n
LEFT JOIN (SELECT *, true AS known FROM ${dim_artists}) AS o ON n.artist_id IS NOT DISTINCT FROM o.artist_id
WHERE (o.known, o.name, o.location, o.latitude, o.longitude)
      IS DISTINCT FROM (true, n.name, n.location, n.latitude, n.longitude)
