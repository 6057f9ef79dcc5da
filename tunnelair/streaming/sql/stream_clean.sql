SELECT * EXCLUDE (origin, delivery_no, source) FROM clean_feed
