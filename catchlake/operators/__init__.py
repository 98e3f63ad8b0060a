"""DataFrame → DataFrame operators over the catch datasets."""
