-- Reversed rows of the relations that flow both ways.
SELECT 'coauthor' AS rel, author_b AS src, author_a AS dst, joint_papers AS weight FROM coauthorships
UNION ALL SELECT 'published', venue, paper, CAST(1 AS DOUBLE) FROM publications
UNION ALL SELECT 'works_at', org, author, CAST(1 AS DOUBLE) FROM affiliations
UNION ALL SELECT 'wrote', paper, author, position FROM authorships
