"""Jobs that read an input, apply operators and write the result to a given location."""
