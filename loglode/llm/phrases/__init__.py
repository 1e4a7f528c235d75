"""Frequent phrase (n-gram) counting and collocation ranking for text corpora."""
