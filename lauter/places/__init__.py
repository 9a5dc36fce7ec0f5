"""Geographic reports: country, state and city summaries, and geospatial analysis of breweries."""
