SELECT * EXCLUDE (bad_cells) FROM cell_posts
WHERE content IS NOT NULL AND post_timestamp IS NOT NULL AND sentiment IS NOT NULL AND language IS NOT NULL
