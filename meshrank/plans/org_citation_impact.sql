-- Institutions by the year-adjusted citation impact of their shares in papers.
WITH y AS (SELECT local_id AS paper, MIN(year) AS year FROM papers WHERE year > 0 AND local_id IS NOT NULL GROUP BY 1),
k AS (SELECT cited_paper AS paper, COUNT(DISTINCT citing_paper) AS c FROM citations WHERE citing_paper <> cited_paper GROUP BY 1),
p AS (SELECT y.paper, y.year, COALESCE(k.c, 0) AS c FROM y LEFT JOIN k ON k.paper = y.paper),
i AS (
  SELECT p.paper, CASE WHEN MAX(c) OVER w = 0 THEN 0 ELSE c / AVG(c) OVER w END AS impact,
         CASE WHEN 10 * (RANK() OVER (PARTITION BY year ORDER BY c DESC) - 1) < COUNT(*) OVER w THEN 1 ELSE 0 END AS top
  FROM p WINDOW w AS (PARTITION BY year)),
a AS (
  SELECT author, paper, COUNT(*) OVER (PARTITION BY paper) AS n
  FROM (SELECT DISTINCT author, paper FROM authorships WHERE author IS NOT NULL AND paper IS NOT NULL) x),
o AS (
  SELECT author, org, COUNT(*) OVER (PARTITION BY author) AS n
  FROM (SELECT DISTINCT author, org FROM affiliations WHERE author IS NOT NULL AND org IS NOT NULL) x),
s AS (SELECT o.org, a.paper, 1.0::DOUBLE / (a.n * o.n) AS part FROM a JOIN o ON o.author = a.author)
SELECT s.org, COUNT(DISTINCT s.paper) AS papers, SUM(s.part) AS paper_share, SUM(s.part * i.impact) / SUM(s.part) AS impact,
       SUM(s.part * i.top) / SUM(s.part) AS top_share
FROM s JOIN i ON i.paper = s.paper GROUP BY s.org
