-- Every hero's number of links.
-- uses: hero_neighbours
SELECT hero_id, count(neighbour) AS degree
FROM (SELECT DISTINCT listed AS hero_id FROM hero_listings) LEFT JOIN hero_neighbours USING (hero_id)
GROUP BY ALL
