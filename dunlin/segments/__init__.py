"""Client ratings, the clustering feature space, and cluster explanations."""
