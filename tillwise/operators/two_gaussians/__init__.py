"""Two-component Gaussian mixture models over one numeric column."""
