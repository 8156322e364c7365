"""Neighbour-preserving embeddings of feature vectors: UMAP and t-SNE."""
