"""DataFrame-to-DataFrame operators: parsing, key resolution, layout and encodings."""
