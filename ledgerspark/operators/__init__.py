"""DataFrame-to-DataFrame transformations, from cleaning steps to finished reports."""
