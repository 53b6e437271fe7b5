-- Per author: distinct papers, citations of those papers by other papers, h-index.
WITH ap AS (SELECT DISTINCT author, paper FROM authorships),
pc AS (SELECT cited_paper AS paper, COUNT(*) AS c FROM (SELECT DISTINCT citing_paper, cited_paper FROM citations
       WHERE citing_paper <> cited_paper) t GROUP BY cited_paper),
apc AS (SELECT ap.author, COALESCE(pc.c, 0) AS c FROM ap LEFT JOIN pc ON pc.paper = ap.paper),
rk AS (SELECT author, c, ROW_NUMBER() OVER (PARTITION BY author ORDER BY c DESC) AS r FROM apc),
am AS (SELECT author, COUNT(*) AS paper_count, SUM(c) AS citation_count,
              CAST(COALESCE(MAX(CASE WHEN c >= r THEN r END), 0) AS INTEGER) AS h_index FROM rk GROUP BY author)
SELECT author, paper_count, citation_count, h_index FROM am
