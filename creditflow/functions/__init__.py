"""Column-level building blocks: text parsers and scorecard rules."""
