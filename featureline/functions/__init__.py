"""Column functions: the six feature rules, timestamp parsing, user-function adapters."""
