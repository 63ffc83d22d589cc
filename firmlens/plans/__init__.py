"""Jobs: each reads the declared tables of a source, composes operators and returns (or writes) its result."""
