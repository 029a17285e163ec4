"""User preference models, trained on ratings and tags with Spark."""
