"""Finding benchmark text in a corpus through a positional inverted index, with SQL functions only."""
