-- Vertex ids with several rows and their number of distinct rows.
SELECT 'author' AS vtype, local_id, COUNT(*) AS rows, COUNT(DISTINCT (name, author_affi, paper_count, citation_count, h_index, p_index, up_index, keyterms)) AS variants FROM authors GROUP BY local_id HAVING COUNT(*) > 1
UNION ALL SELECT 'paper', local_id, COUNT(*), COUNT(DISTINCT (title, authors, affiliations, year, venue, abstracts)) FROM papers GROUP BY local_id HAVING COUNT(*) > 1
UNION ALL SELECT 'org', local_id, COUNT(*), COUNT(DISTINCT (oname, otype)) FROM orgs GROUP BY local_id HAVING COUNT(*) > 1
UNION ALL SELECT 'venue', local_id, COUNT(*), COUNT(DISTINCT row(vname)) FROM venues GROUP BY local_id HAVING COUNT(*) > 1
