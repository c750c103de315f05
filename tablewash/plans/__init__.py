"""Run, audit and search for recipes: ordered sequences of cleaning steps."""
