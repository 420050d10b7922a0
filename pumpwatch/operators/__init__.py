"""DataFrame-to-DataFrame operators; batch and streaming jobs share them."""
