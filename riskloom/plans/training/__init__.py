"""Training jobs for the autoencoder and the three classifiers."""
