"""License detection using conditional compression. See ``scan`` for the entry point."""
