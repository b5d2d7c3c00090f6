"""DataFrame-to-DataFrame operators: joins, ids, constraints, validation, sketches."""
