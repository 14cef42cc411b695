SELECT search_id, term FROM searches
