"""Classifiers: training, scoring, saving and loading."""
