SELECT term, entries FROM watchlist
