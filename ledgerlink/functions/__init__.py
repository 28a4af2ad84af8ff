"""Column expressions of the flow: JSON decoding rules, encoding, keys, clocks and headers."""
