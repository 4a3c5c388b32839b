"""Classifiers. Rows stay on the executors; only model-sized state is collected or broadcast."""
