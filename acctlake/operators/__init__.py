"""Table-level operators: joins, aggregations, constraints, rules, updates and change logs."""
