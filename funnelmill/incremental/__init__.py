"""Tables that are updated incrementally from each load, without a full rebuild."""
