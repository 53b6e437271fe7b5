-- Groups of authors linked by three joint papers or more.
WITH RECURSIVE l AS (
  SELECT DISTINCT a, b FROM (
    SELECT author_a AS a, author_b AS b FROM coauthorships WHERE joint_papers >= 3 AND NOT isnan(joint_papers)
    UNION ALL SELECT author_b, author_a FROM coauthorships WHERE joint_papers >= 3 AND NOT isnan(joint_papers)) x),
v AS (
  SELECT DISTINCT author FROM (
    SELECT local_id AS author FROM authors UNION ALL SELECT author_a FROM coauthorships UNION ALL SELECT author_b FROM coauthorships) x
  WHERE author IS NOT NULL),
r AS (SELECT author, author AS seen FROM v UNION SELECT r.author, l.b FROM r JOIN l ON l.a = r.seen),
g AS (SELECT author, MIN(seen) AS first_author FROM r GROUP BY author)
SELECT author, first_author, COUNT(*) OVER (PARTITION BY first_author) AS authors FROM g
