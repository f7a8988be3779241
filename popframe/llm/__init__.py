"""Text-corpus jobs: from raw documents to clean, tokenised training data."""
