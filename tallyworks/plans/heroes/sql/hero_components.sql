-- uses: hero_degrees
WITH RECURSIVE lowest(hero_id, component_id) USING KEY (hero_id) AS (
    SELECT hero_id, hero_id FROM hero_degrees
    UNION ALL
    SELECT neighbour, min(changed.component_id)
    FROM lowest changed
    JOIN hero_neighbours USING (hero_id)
    JOIN recurring.lowest known ON known.hero_id = neighbour
    WHERE changed.component_id < known.component_id
    GROUP BY neighbour
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM lowest
