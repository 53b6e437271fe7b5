-- Co-author pairs and shared papers from authorships.
WITH ap AS (SELECT DISTINCT author, paper FROM authorships),
dc AS (SELECT x.author AS author_a, y.author AS author_b, CAST(COUNT(*) AS DOUBLE) AS joint_papers
       FROM ap x JOIN ap y ON x.paper = y.paper AND x.author < y.author GROUP BY 1, 2)
SELECT * FROM dc
