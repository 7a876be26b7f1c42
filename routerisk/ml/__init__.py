"""Training data preparation, classifiers and model explainability, built on DataFrames and MLlib."""
