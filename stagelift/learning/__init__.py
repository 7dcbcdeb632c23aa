"""Impute missing values in staged leads using DataFrame-backed models trained on loaded leads."""
