"""Generic DataFrame operators: repairs, checks, analytics, graphs, ratings, sketches, models."""
