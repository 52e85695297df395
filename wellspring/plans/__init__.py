"""Jobs and analytic views built from the operators, plus one runner per query."""
