-- Co-author pairs listed in both orders.
SELECT LEAST(author_a, author_b) AS author_lo, GREATEST(author_a, author_b) AS author_hi,
       COUNT(*) FILTER (WHERE author_a < author_b) AS forward_rows, COUNT(*) FILTER (WHERE author_a > author_b) AS backward_rows,
       SUM(joint_papers) FILTER (WHERE author_a < author_b) AS forward_weight, SUM(joint_papers) FILTER (WHERE author_a > author_b) AS backward_weight
FROM coauthorships WHERE author_a <> author_b GROUP BY 1, 2
HAVING COUNT(*) FILTER (WHERE author_a < author_b) > 0 AND COUNT(*) FILTER (WHERE author_a > author_b) > 0
