"""Series operators: features, detectors, scores, patterns, summaries, listings and rankings."""
