"""Column functions: business clock, timestamp parsing, text folding and map math."""
