-- Course enrolments without a usable programme parent.
WITH cur AS (SELECT * FROM enrolments QUALIFY row_number() OVER (PARTITION BY e_id ORDER BY e_modified DESC) = 1)
SELECT c.e_id, c.e_student, c.e_module, c.e_parent,
       CASE WHEN c.e_parent IS NULL THEN 'no_parent'
            WHEN p.e_id IS NULL THEN 'missing_parent'
            ELSE 'parent_not_programme' END AS problem
FROM cur c LEFT JOIN cur p ON p.e_id = c.e_parent
WHERE c.e_type = 'CS' AND (c.e_parent IS NULL OR p.e_id IS NULL OR p.e_type <> 'PR')
