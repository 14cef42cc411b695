"""Models trained on posts: sentiment, forecasts, hourly activity clusters, topics and related terms."""
