-- Relation rows that would stop a ranking run.
SELECT 'coauthorships' AS rel, row_id, 'null_end' AS problem FROM coauthorships WHERE author_a IS NULL OR author_b IS NULL
UNION ALL SELECT 'coauthorships', row_id, 'bad_weight' FROM coauthorships WHERE joint_papers IS NULL OR isnan(joint_papers) OR isinf(joint_papers)
UNION ALL SELECT 'citations', row_id, 'null_end' FROM citations WHERE citing_paper IS NULL OR cited_paper IS NULL
UNION ALL SELECT 'publications', row_id, 'null_end' FROM publications WHERE paper IS NULL OR venue IS NULL
UNION ALL SELECT 'affiliations', row_id, 'null_end' FROM affiliations WHERE author IS NULL OR org IS NULL
UNION ALL SELECT 'authorships', row_id, 'null_end' FROM authorships WHERE author IS NULL OR paper IS NULL
UNION ALL SELECT 'authorships', row_id, 'bad_weight' FROM authorships WHERE position IS NULL OR isnan(position) OR isinf(position)
UNION ALL SELECT 'authorships', row_id, 'zero_position' FROM authorships WHERE position = 0
