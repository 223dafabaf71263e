"""DataFrame-to-DataFrame operators over record streams and changelog tables."""
