SELECT d.ord, d.dataset_name, first(p.point_id ORDER BY p.ord) AS point_id,
    first(p.testcase_id ORDER BY p.ord) AS testcase_id, first(p.title ORDER BY p.ord) AS title,
    count(p.ord) AS candidates
FROM run_control d
LEFT JOIN run_control p ON p.sheet = 'test_point' AND p.title <> '' AND contains(lower(p.title), lower(d.dataset_name))
WHERE d.sheet = 'catalogue'
GROUP BY d.ord, d.dataset_name
