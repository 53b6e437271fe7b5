-- Co-author self-pairs and self-citations.
SELECT 'coauthorships' AS rel, author_a AS local_id, COUNT(*) AS rows FROM coauthorships WHERE author_a = author_b GROUP BY author_a
UNION ALL SELECT 'citations', cited_paper, COUNT(*) FROM citations WHERE citing_paper = cited_paper GROUP BY cited_paper
