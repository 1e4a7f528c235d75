"""Read and write WARC files (ISO 28500), and extract metadata and plain text from response records."""
