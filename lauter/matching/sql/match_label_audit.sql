-- Each labelled pair against the raw table, its other verdicts and the chains of matches.
-- uses: tallied_pairs
WITH RECURSIVE matches AS (
    SELECT unnest([id_a, id_b]) AS one, unnest([id_b, id_a]) AS other
    FROM tallied_pairs WHERE judged_same > 0 AND judged_different = 0
), reached (id_a, id_b) AS (
    SELECT id_a, id_a FROM tallied_pairs
    UNION
    SELECT id_a, other FROM reached JOIN matches ON id_b = one
), known AS (
    SELECT id FROM raw_breweries WHERE id IS NOT NULL
)
SELECT pair.*,
       CASE WHEN pair.id_a NOT IN (FROM known) OR pair.id_b NOT IN (FROM known)
                THEN 'unknown_listing'
            WHEN judged_same > 0 AND judged_different > 0 THEN 'disputed'
            WHEN judged_different > 0 AND reached.id_a IS NOT NULL THEN 'contradicted'
            WHEN judged_same + judged_different > 0 THEN 'sound'
            WHEN reached.id_a IS NOT NULL THEN 'implied'
            ELSE 'open' END AS finding
FROM tallied_pairs pair LEFT JOIN reached ON (pair.id_a, pair.id_b) = (reached.id_a, reached.id_b)
