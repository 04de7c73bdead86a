-- uses: hero_degrees, parsed_hero_names
SELECT hero_id, name, degree, rank() OVER (ORDER BY degree DESC)::INTEGER AS place
FROM hero_degrees
LEFT JOIN (SELECT hero_id, min(name) AS name FROM parsed_hero_names GROUP BY ALL) USING (hero_id)
WHERE degree > 0
QUALIFY place <= 10
