SELECT DISTINCT dimension, member_id, name
FROM members ANTI JOIN links USING (dimension, member_id)
