-- Papers ranked three rounds on citations alone.
WITH v AS (SELECT DISTINCT local_id FROM (
    SELECT local_id FROM papers UNION ALL SELECT citing_paper FROM citations UNION ALL SELECT cited_paper FROM citations) t),
s0 AS (SELECT local_id, CAST(1 AS DOUBLE) AS score FROM v),
r1 AS MATERIALIZED (SELECT s.local_id, COALESCE(m.msg, s.score) AS raw FROM s0 s LEFT JOIN (
    SELECT c.cited_paper AS local_id, SUM(q.score) AS msg FROM citations c JOIN s0 q ON c.citing_paper = q.local_id
    GROUP BY 1) m ON s.local_id = m.local_id),
s1 AS MATERIALIZED (SELECT local_id, raw / SUM(raw) OVER () AS score FROM r1),
r2 AS MATERIALIZED (SELECT s.local_id, COALESCE(m.msg, s.score) AS raw FROM s1 s LEFT JOIN (
    SELECT c.cited_paper AS local_id, SUM(q.score) AS msg FROM citations c JOIN s1 q ON c.citing_paper = q.local_id
    GROUP BY 1) m ON s.local_id = m.local_id),
s2 AS MATERIALIZED (SELECT local_id, raw / SUM(raw) OVER () AS score FROM r2),
r3 AS MATERIALIZED (SELECT s.local_id, COALESCE(m.msg, s.score) AS raw FROM s2 s LEFT JOIN (
    SELECT c.cited_paper AS local_id, SUM(q.score) AS msg FROM citations c JOIN s2 q ON c.citing_paper = q.local_id
    GROUP BY 1) m ON s.local_id = m.local_id),
s3 AS MATERIALIZED (SELECT local_id, raw / SUM(raw) OVER () AS score FROM r3)
SELECT local_id, score FROM s3
