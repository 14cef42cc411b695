SELECT post_id, post_timestamp, sentiment FROM eligible WHERE regexp_matches(norm, 'zunqor|\bbrivalq\b|^oxmerq')
