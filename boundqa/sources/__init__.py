"""Input tables, manifests and archive decoding."""
