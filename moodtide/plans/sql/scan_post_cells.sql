SELECT * EXCLUDE (updated_ms) FROM cell_posts
