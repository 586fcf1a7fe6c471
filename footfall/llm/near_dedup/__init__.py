"""Near-duplicate detection with HyperMinHash sketches. See ``detection`` for the entry points."""
