"""Continuous loading: deliveries arrive as a stream of manifests."""
