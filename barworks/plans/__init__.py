"""Query plans: each function reads the landed tables and returns one report."""
