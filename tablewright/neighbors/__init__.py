"""Distance joins over feature vectors: a spatial index, nearest neighbours, radius pairs and silhouette scores."""
