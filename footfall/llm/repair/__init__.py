"""Structural repair of conversations using minimum-cost edits."""
