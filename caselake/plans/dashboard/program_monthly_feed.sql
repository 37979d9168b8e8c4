SELECT * EXCLUDE (feed_no) FROM (${numbered_program_feed}) ORDER BY feed_no
