"""DataFrame-to-DataFrame building blocks: counts, windows, offsets, ordering and sketches."""
