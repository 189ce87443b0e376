"""DataFrame-to-DataFrame transformations, independent of table locations. Row-wise ones also support streaming."""
