-- uses: hero_degrees
WITH RECURSIVE reached(hero_id, distance) USING KEY (hero_id) AS (
    (SELECT hero_id, 0 FROM hero_degrees ORDER BY degree DESC, hero_id LIMIT 1)
    UNION ALL
    SELECT DISTINCT neighbour, distance + 1
    FROM reached JOIN hero_neighbours USING (hero_id)
    WHERE neighbour NOT IN (SELECT hero_id FROM recurring.reached)
)
SELECT hero_id, distance FROM hero_degrees LEFT JOIN reached USING (hero_id)
