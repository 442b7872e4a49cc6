"""Training, evaluation and interpretation of recommender models built on movie ratings."""
