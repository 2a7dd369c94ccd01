"""Models trained on an index: latent factors, clustering, topics, classification and ranking."""
