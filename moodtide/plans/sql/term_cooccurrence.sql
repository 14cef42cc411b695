SELECT term_a, term_b, shared_posts, shared_posts / either_posts AS jaccard, polarity FROM term_pairs
