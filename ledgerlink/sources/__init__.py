"""Topic logs as DataFrames: reading exported or published topic folders and writing them."""
