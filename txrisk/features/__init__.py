"""Account profiles and the model inputs derived from them."""
