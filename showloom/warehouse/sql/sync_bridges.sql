WITH listed AS (SELECT dimension, show_id, name FROM current_items),
stored AS (
    SELECT dimension, show_id, name
    FROM links JOIN members USING (dimension, member_id) SEMI JOIN current_titles USING (show_id))
SELECT *, 'add' AS change FROM (FROM listed EXCEPT FROM stored)
UNION ALL
SELECT *, 'remove' FROM (FROM stored EXCEPT FROM listed)
