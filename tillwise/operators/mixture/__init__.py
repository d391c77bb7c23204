"""Multivariate Gaussian mixtures with full covariances."""
