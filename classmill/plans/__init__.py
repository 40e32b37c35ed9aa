"""Domain-agnostic distributed building blocks: row numbering, graph algorithms, joins and lineage."""
