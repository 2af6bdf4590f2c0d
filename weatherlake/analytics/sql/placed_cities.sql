-- uses: snapshot
SELECT city, temp_c, place, radians(latitude) AS lat, radians(longitude) AS lon
FROM snapshot
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND (latitude <> 0 OR longitude <> 0)
