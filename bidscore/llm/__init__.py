"""Jobs that prepare text for training language models: cleaning, deduplication, mixing, tokenising."""
