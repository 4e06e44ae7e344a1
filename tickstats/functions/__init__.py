"""Column expressions: typing of raw values, orderings and display formatting."""
