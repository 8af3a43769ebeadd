"""Training algorithms, classifiers and model persistence."""
