"""Models trained on the catalogue. Each is persisted, and predictions use the saved model."""
