-- Each pair of listings with the verdicts that it was given.
SELECT least(id_a, id_b) AS id_a, greatest(id_a, id_b) AS id_b,
       count(*) AS times_sent,
       count(*) FILTER (same_brewery) AS judged_same,
       count(*) FILTER (NOT same_brewery) AS judged_different
FROM match_labels
GROUP BY 1, 2
