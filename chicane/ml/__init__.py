"""Lap-time models: training sets, splits, MLlib regressors, a neural network, and their evaluation."""
