"""Text-to-text models: an interface for custom models and three models trained with Spark."""
