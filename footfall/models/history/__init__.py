"""A recommender that encodes each visit history four ways and fuses the resulting scores."""
