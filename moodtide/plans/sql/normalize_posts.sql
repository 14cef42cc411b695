SELECT post_id, norm FROM texts
