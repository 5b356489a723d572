SELECT * FROM all_join
