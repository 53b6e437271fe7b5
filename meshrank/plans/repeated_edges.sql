-- End pairs listed more than once per relation table.
SELECT 'coauthorships' AS rel, author_a AS first_end, author_b AS second_end, COUNT(*) AS rows, COUNT(*) - COUNT(DISTINCT (row_id, joint_papers)) AS copies FROM coauthorships GROUP BY 2, 3 HAVING COUNT(*) > 1
UNION ALL SELECT 'citations', citing_paper, cited_paper, COUNT(*), COUNT(*) - COUNT(DISTINCT row_id) FROM citations GROUP BY 2, 3 HAVING COUNT(*) > 1
UNION ALL SELECT 'publications', paper, venue, COUNT(*), COUNT(*) - COUNT(DISTINCT row_id) FROM publications GROUP BY 2, 3 HAVING COUNT(*) > 1
UNION ALL SELECT 'affiliations', author, org, COUNT(*), COUNT(*) - COUNT(DISTINCT row_id) FROM affiliations GROUP BY 2, 3 HAVING COUNT(*) > 1
UNION ALL SELECT 'authorships', author, paper, COUNT(*), COUNT(*) - COUNT(DISTINCT (row_id, position)) FROM authorships GROUP BY 2, 3 HAVING COUNT(*) > 1
