-- uses: hero_listings
SELECT least(hero, listed) AS hero_a, greatest(hero, listed) AS hero_b,
       count(DISTINCT hero) = 2 AS mutual
FROM hero_listings
WHERE hero != listed
GROUP BY ALL
