"""Lexicon-based toxicity scoring with fuzzy matching and context weighting."""
