-- Papers cited by at least 0.1% of citation rows (exact counts).
SELECT cited_paper AS local_id, COUNT(*) AS citations_est FROM citations GROUP BY cited_paper
HAVING COUNT(*) >= 0.001 * (SELECT COUNT(*) FROM citations)
