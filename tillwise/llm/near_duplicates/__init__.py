"""Near-duplicate detection using the probability Jaccard similarity of weighted word shingles."""
