"""Collocation mining: finding phrases whose words co-occur far more often than by chance."""
