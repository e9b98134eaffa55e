"""Table schemas, stored-table access and feed payload parsing."""
