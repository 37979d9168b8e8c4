"""DataFrame transformations shared across jobs. All of them tolerate key skew."""
