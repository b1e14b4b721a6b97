"""DataFrame-to-DataFrame transformations. They are independent of storage paths and process all segments at once."""
