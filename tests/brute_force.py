"""Brute-force NumPy reference implementations used to validate the distributed model fits."""

import numpy as np


def squared_distances(points, centres):
    return np.square(points[:, None, :] - np.asarray(centres)[None, :, :]).sum(axis=2)


def assign_nearest_centres(points, centres):
    """Return each point's nearest centre index and squared distance, breaking ties by lowest index."""
    sq_distances = squared_distances(points, centres)
    return (sq_distances <= sq_distances.min(axis=1, keepdims=True) + 1e-9).argmax(
        axis=1
    ), sq_distances.min(axis=1)


def fit_kmeans(points, initial_centres):
    """Fit k-means and return the final centres and iteration count."""
    centres = np.array(initial_centres, dtype=float)
    threshold = 1e-4 * points.var(axis=0).mean()
    for n_iter in range(1, 301):
        labels, previous = assign_nearest_centres(points, centres)[0], centres
        centres = np.array(
            [
                points[labels == j].mean(axis=0) if j in labels else old
                for j, old in enumerate(previous)
            ]
        )
        if np.square(centres - previous).sum() <= threshold:
            break
    return centres, n_iter


def scatter(points, labels):
    """Return the within-cluster sum of squares."""
    labels = np.asarray(labels)
    return sum(
        np.square(points[labels == label] - points[labels == label].mean(axis=0)).sum()
        for label in set(labels)
    )


def assign_hour_bands(points, k=3):
    return points[:, 4] * k // 24


def posteriors(points, weights, means, covariances):
    """Return each point's posterior component probabilities and log density."""
    log_probs = []
    for weight, mean, covariance in zip(weights, means, covariances):
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        sq_mahalanobis = (np.square((points - mean) @ eigenvectors) / eigenvalues).sum(
            axis=1
        )
        log_probs.append(
            np.log(weight)
            - (sq_mahalanobis + np.log(2 * np.pi * eigenvalues).sum()) / 2
        )
    log_density = np.logaddexp.reduce(log_probs)
    return np.exp(log_probs - log_density).T, log_density


def estimate_gmm_parameters(points, resp):
    """Estimate the mixture weights, means and covariances from the responsibilities ``resp`` (M-step)."""
    means = [np.average(points, axis=0, weights=weights) for weights in resp.T]
    ridge = 1e-6 * np.eye(points.shape[1])
    return (
        resp.mean(axis=0),
        means,
        [np.cov(points.T, aweights=weights, ddof=0) + ridge for weights in resp.T],
    )


def fit_gmm(points, model):
    """Fit a Gaussian mixture with EM and return the model, iteration count and convergence flag."""
    prev_log_likelihood = np.inf
    for n_iter in range(1, 101):
        resp, log_density = posteriors(points, *model)
        model = estimate_gmm_parameters(points, resp)
        if abs(log_density.mean() - prev_log_likelihood) < 1e-3:
            return model, n_iter, True
        prev_log_likelihood = log_density.mean()
    return model, 100, False


def hour_band_log_likelihood(points, k=3):
    """Return the mean log-likelihood of a mixture with one component per hour band."""
    bands = assign_hour_bands(points, k)
    return posteriors(
        points,
        *estimate_gmm_parameters(
            points, (bands[:, None] == np.unique(bands)).astype(float)
        )
    )[1].mean()
