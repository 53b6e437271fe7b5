-- Three ranking rounds over customers, orders, parts and suppliers.
WITH e1 AS (
  SELECT 1 AS a_vt, o_custkey AS a, 2 AS b_vt, o_orderkey AS b, CAST(1 AS DOUBLE) AS w, false AS d FROM orders
  UNION ALL SELECT 2, l_orderkey, 3, l_partkey, CAST(l_quantity AS DOUBLE), false FROM lineitem
  UNION ALL SELECT 4, l_suppkey, 3, l_partkey, CAST(l_linenumber AS DOUBLE), true FROM lineitem),
ok AS MATERIALIZED (SELECT * FROM e1 WHERE a IS NOT NULL AND b IS NOT NULL AND w > 0 AND isfinite(w)),
e AS MATERIALIZED (
  SELECT a_vt AS src_vt, a AS src, b_vt AS dst_vt, b AS dst, w, d FROM ok UNION ALL SELECT b_vt, b, a_vt, a, w, d FROM ok),
v AS (
  SELECT DISTINCT vt, local_id FROM (
    SELECT 1 AS vt, c_custkey AS local_id FROM customer UNION ALL SELECT 2, o_orderkey FROM orders
    UNION ALL SELECT 3, p_partkey FROM part UNION ALL SELECT 4, s_suppkey FROM supplier
    UNION ALL SELECT src_vt, src FROM e) t),
s0 AS (SELECT vt, local_id, CAST(1 AS DOUBLE) AS score FROM v),
r1 AS MATERIALIZED (
  SELECT s.vt, s.local_id, COALESCE(m.msg, s.score) AS raw FROM s0 s LEFT JOIN (
    SELECT e.dst_vt AS vt, e.dst AS local_id,
           SUM(CASE WHEN e.d THEN q.score / e.w ELSE q.score * e.w END) AS msg
    FROM e JOIN s0 q ON e.src_vt = q.vt AND e.src = q.local_id GROUP BY 1, 2) m
  ON s.vt = m.vt AND s.local_id = m.local_id),
s1 AS MATERIALIZED (SELECT vt, local_id, raw / SUM(raw) OVER (PARTITION BY vt) AS score FROM r1),
r2 AS MATERIALIZED (
  SELECT s.vt, s.local_id, COALESCE(m.msg, s.score) AS raw FROM s1 s LEFT JOIN (
    SELECT e.dst_vt AS vt, e.dst AS local_id,
           SUM(CASE WHEN e.d THEN q.score / e.w ELSE q.score * e.w END) AS msg
    FROM e JOIN s1 q ON e.src_vt = q.vt AND e.src = q.local_id GROUP BY 1, 2) m
  ON s.vt = m.vt AND s.local_id = m.local_id),
s2 AS MATERIALIZED (SELECT vt, local_id, raw / SUM(raw) OVER (PARTITION BY vt) AS score FROM r2),
r3 AS MATERIALIZED (
  SELECT s.vt, s.local_id, COALESCE(m.msg, s.score) AS raw FROM s2 s LEFT JOIN (
    SELECT e.dst_vt AS vt, e.dst AS local_id,
           SUM(CASE WHEN e.d THEN q.score / e.w ELSE q.score * e.w END) AS msg
    FROM e JOIN s2 q ON e.src_vt = q.vt AND e.src = q.local_id GROUP BY 1, 2) m
  ON s.vt = m.vt AND s.local_id = m.local_id),
s3 AS MATERIALIZED (SELECT vt, local_id, raw / SUM(raw) OVER (PARTITION BY vt) AS score FROM r3)
SELECT CASE vt WHEN 1 THEN 'customer' WHEN 2 THEN 'order' WHEN 3 THEN 'part' WHEN 4 THEN 'supplier' END AS vtype, local_id, score FROM s3
