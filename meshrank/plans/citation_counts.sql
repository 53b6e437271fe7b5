-- Citations received per paper.
SELECT cited_paper AS local_id, COUNT(*) AS citing_rows, COUNT(DISTINCT citing_paper) AS citing_papers,
       COUNT(*) FILTER (WHERE citing_paper = cited_paper) AS self_citations
FROM citations GROUP BY cited_paper
