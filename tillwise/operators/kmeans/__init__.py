"""k-means models, fitting with explicit or seeded initialisation, and per-group fitting."""
