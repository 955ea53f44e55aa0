WITH RECURSIVE links AS (
    SELECT DISTINCT group_id AS parent, related_group_id AS child FROM org_group_map
    WHERE group_id IS NOT NULL AND related_group_id IS NOT NULL AND deactivation_date IS NULL
), paths(ancestor_id, descendant_id, depth) USING KEY (ancestor_id, descendant_id) AS (
    SELECT parent, child, 1 FROM links
    UNION ALL
    SELECT DISTINCT p.ancestor_id, child, p.depth + 1
    FROM paths p JOIN links ON parent = p.descendant_id
    ANTI JOIN recurring.paths known ON known.ancestor_id = p.ancestor_id AND known.descendant_id = child
)
SELECT * FROM paths
