"""Reports on clean trips: summaries, trends, routes, timelines and the location network."""
