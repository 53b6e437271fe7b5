-- Distinct co-authors per author (exact).
SELECT author, CAST(COUNT(DISTINCT other) AS DOUBLE) AS coauthors_est FROM (
  SELECT author_a AS author, author_b AS other FROM coauthorships WHERE author_a <> author_b
  UNION ALL SELECT author_b, author_a FROM coauthorships WHERE author_a <> author_b) t GROUP BY author
