-- Bag union of the four vertex tables.
SELECT 'author' AS vtype, local_id, name AS label FROM authors
UNION ALL SELECT 'paper', local_id, title FROM papers
UNION ALL SELECT 'org', local_id, oname FROM orgs
UNION ALL SELECT 'venue', local_id, vname FROM venues
