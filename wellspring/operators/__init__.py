"""Row-set operators: cleaning, typing, constraint checks, ids and the keyed merge."""
