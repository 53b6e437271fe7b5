-- Pairs whose delivered and derived co-author weights disagree.
WITH ap AS (SELECT DISTINCT author, paper FROM authorships),
dc AS (SELECT x.author AS author_a, y.author AS author_b, CAST(COUNT(*) AS DOUBLE) AS joint_papers
       FROM ap x JOIN ap y ON x.paper = y.paper AND x.author < y.author GROUP BY 1, 2),
li AS (SELECT LEAST(author_a, author_b) AS author_lo, GREATEST(author_a, author_b) AS author_hi,
              MAX(joint_papers) AS listed_weight FROM coauthorships WHERE author_a <> author_b GROUP BY 1, 2)
SELECT COALESCE(li.author_lo, dc.author_a) AS author_lo, COALESCE(li.author_hi, dc.author_b) AS author_hi,
       li.listed_weight, dc.joint_papers AS derived_weight
FROM li FULL JOIN dc ON li.author_lo = dc.author_a AND li.author_hi = dc.author_b
WHERE li.listed_weight IS DISTINCT FROM dc.joint_papers
