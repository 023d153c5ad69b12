"""Table operators: current state of change logs, range joins, changelogs, sketches."""
