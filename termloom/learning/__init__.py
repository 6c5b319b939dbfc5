"""Models trained on an index: theme clusters, topic models, latent embeddings, classifiers and rankers."""
