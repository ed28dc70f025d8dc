"""Machine learning on listening history: music and user similarity, recommendations and predictions."""
