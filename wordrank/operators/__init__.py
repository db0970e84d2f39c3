"""DataFrame operators: counting, ranking, sketches, line hygiene, totals and checks."""
