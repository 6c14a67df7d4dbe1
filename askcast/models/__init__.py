"""Training, inference and persistence for classifiers and text encoders."""
