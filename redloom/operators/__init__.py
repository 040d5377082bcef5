"""DataFrame-to-DataFrame transformations, independent of paths and file formats."""
