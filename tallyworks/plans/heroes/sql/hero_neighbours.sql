-- Every link as seen from both of its ends.
-- uses: hero_links
SELECT unnest([hero_a, hero_b]) AS hero_id, unnest([hero_b, hero_a]) AS neighbour FROM hero_links
