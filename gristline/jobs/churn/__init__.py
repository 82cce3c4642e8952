"""Customer churn workflows for a streaming service: table ingestion, model training and request scoring."""
