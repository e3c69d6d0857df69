"""DataFrame-to-DataFrame operators over page, annotation and log tables."""
